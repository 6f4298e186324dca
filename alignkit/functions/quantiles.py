"""Exact median per group without holding a whole group in one buffer.

Spark's exact ``median`` keeps every distinct value of a group in one aggregation
buffer, so one hot group (a country with a third of all rows) would sit whole in a
single task.  Here an approximate quantile sketch first brackets the two middle
ranks of each group in a narrow value window [lo, hi]; a second aggregation counts
the values below the window and collects the distinct values inside it with their
counts.  The window holds about ``4 n / accuracy`` values, so every buffer stays
small, and the middle values are then read off exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str,
                 accuracy: int = 10_000, out: str = "median") -> DataFrame:
    """One row per group with at least one non-NULL ``value``: the exact median
    (mean of the two middle values for an even count)."""
    x = F.col(value)
    rows = df.select(*group_cols, x.alias("_x")).filter(F.col("_x").isNotNull())
    slack = 2.0 / accuracy
    # With accuracy a the rank error of percentile_approx is at most n / a, so the
    # values at (middle -+ 2 n / a) lie below / above both middle values.
    bounds = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - 2 * slack), min(1.0, 0.5 + 2 * slack)],
                            accuracy).alias("_mid"))
    bounds = bounds.select(*group_cols, "_n",
                           F.col("_mid")[0].alias("_lo"), F.col("_mid")[1].alias("_hi"))
    # Distinct values with counts, then only the window and a count below it.
    counted = rows.groupBy(*group_cols, "_x").agg(F.count(F.lit(1)).alias("_c"))
    # A group's key may hold NULL, which equals NULL inside a struct.
    bounds = bounds.select(F.struct(*group_cols).alias("_g"), "_n", "_lo", "_hi")
    joined = counted.join(bounds, F.struct(*group_cols) == F.col("_g"))
    below = F.sum(F.when(F.col("_x") < F.col("_lo"), F.col("_c")).otherwise(F.lit(0)))
    window = F.sort_array(F.collect_list(
        F.when((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")),
               F.struct("_x", "_c"))))
    g = joined.groupBy(*group_cols).agg(F.first("_n").alias("_n"), below.alias("_below"),
                                        window.alias("_w"))
    # Ranks (1-based) of the two middle values among all values of the group.
    k1 = F.floor((F.col("_n") + 1) / 2).cast("long")
    k2 = F.ceil((F.col("_n") + 1) / 2).cast("long")

    def value_at(k):
        # Walk the window's (value, count) pairs accumulating counts from _below.
        cum = F.aggregate(
            "_w", F.struct(F.col("_below").alias("seen"), F.lit(None).cast("double").alias("v")),
            lambda acc, e: F.struct(
                (acc["seen"] + e["_c"]).alias("seen"),
                F.when(acc["v"].isNull() & (acc["seen"] + e["_c"] >= k), e["_x"].cast("double"))
                .otherwise(acc["v"]).alias("v")))
        return cum["v"]
    return g.select(*group_cols, ((value_at(k1) + value_at(k2)) / 2).alias(out))
