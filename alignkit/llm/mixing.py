"""Mixing sources to target weights by Poisson replication.

Each source gets a rate, the mean number of times that one of its documents appears in the
mixture.  A document's count is the inverse of the Poisson distribution with that mean at a
uniform number hashed from its id, so a rerun draws the same mixture and no task needs to
know what others drew.  Copies are spread over the cluster in random order.

A null source is a source of its own.  Sources without a target keep their size (rate 1).
A null id draws by its text.  Documents with equal ids draw the same count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignkit.llm.files import written


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, size): the bytes of text of each source, each document one more."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights that grow with a source's size to a power below 1: large sources
    are thinned and small ones repeated."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def source_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): mean copies per document, so that each source's share of the text
    follows its weight and the text of all weighted sources together appears `epochs` times."""
    both = sizes.join(weights.select(F.struct("source").alias("key"), "weight"),
                      F.struct(sizes["source"]) == F.col("key"), "left")
    total = both.agg(F.sum(F.when(F.col("weight").isNotNull(), F.col("size"))).alias("size"),
                     F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return both.select("source", F.lit(1.0).alias("rate"))
    scale = float(epochs) * float(total["size"]) / float(total["weight"])
    return both.select("source", F.coalesce(F.col("weight") * scale / F.col("size"), F.lit(1.0)).alias("rate"))


def poisson_steps(rate: float) -> np.ndarray:
    """P(count <= 0), P(count <= 1), ... up to where the double nearest is 1."""
    if rate <= 0:
        return np.ones(1)
    k = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
    log_p = k * np.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    steps = np.minimum(np.cumsum(np.exp(log_p)), 1.0)
    return steps[: int(np.searchsorted(steps, 1 - 2.0 ** -52)) + 1]


def _with_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(steps=[poisson_steps(r).tolist() for r in frame["rate"]])


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2 ** 53))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixture in random order: a row `row` with the columns of a document, `copy`
    (1, 2, ...) and the `rate` of its source."""
    known = written(rates.select("source", "rate").mapInPandas(
        _with_steps, "source string, rate double, steps array<double>"), "mixing-rates")
    draw = uniform(seed, F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(source_col).cast("string")).alias("key"),
                       draw.alias("draw"))
    known = known.select(F.struct("source").alias("key"), "rate", "steps")
    copies = F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    return (rows.join(known, "key").withColumn("copies", copies).where("copies > 0")
            .select("row", "rate", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("place", F.xxhash64(F.lit(seed), F.col(f"row.{id_col}"), "copy", F.lit("order")))
            .repartition("place").sortWithinPartitions("place"))
