"""Pivot of country-level concordance: rows (country, indicator), columns fiscal
years, with totals and the aggregator menu of the pivot widget.

The pivot is computed on the cluster: the facts are aggregated once per cell
(country, indicator, year), which is a small result, and totals come from grouping
sets of the same aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.functions.quantiles import exact_median

FACT_YEARS = list(range(2018, 2027))  # every fiscal year a fact can have
PIVOT_YEARS = list(range(2018, 2026))  # year columns of the pivot download


def pivot_sum(combined: DataFrame, years: Sequence[int] = FACT_YEARS,
              measure: str = "ou_concordance") -> DataFrame:
    """One row per (country, indicator) of the facts; cell = sum of non-null
    ``measure`` in that year, 0 when the cell has rows but no value, NULL when it
    has no row."""
    cells = (combined.groupBy("ou", "indicator", "period")
             .agg(F.coalesce(F.sum(measure), F.lit(0.0)).alias("_v")))
    return (cells.groupBy("ou", "indicator")
            .agg(*[F.max(F.when(F.col("period") == y, F.col("_v"))).alias(f"p_{y}")
                   for y in years]))


def pivot_totals(combined: DataFrame, measure: str = "ou_concordance") -> DataFrame:
    """Long form with cell, row, column and grand totals per country.  The facts are
    summed per cell first, so the totals are built from few rows."""
    cells = combined.groupBy("ou", "indicator", "period").agg(
        F.sum(measure).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    g = cells.groupingSets(
        [["ou", "indicator", "period"], ["ou", "indicator"], ["ou", "period"], ["ou"]],
        "ou", "indicator", "period").agg(
        (F.grouping("indicator") * 2 + F.grouping("period")).alias("_gid"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("value"), F.sum("_rows").alias("n_rows"))
    kind = (F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "row")
            .when(F.col("_gid") == 2, "column").otherwise("grand"))
    return g.select("ou", kind.alias("total_kind"), "indicator", "period", "value", "n_rows")


def pivot_fractions(totals: DataFrame) -> DataFrame:
    """Cell value as a fraction of the country total, its row and its column."""
    cells = totals.filter(F.col("total_kind") == "cell")
    grand = totals.filter(F.col("total_kind") == "grand").select("ou", F.col("value").alias("_g"))
    rows = totals.filter(F.col("total_kind") == "row").select("ou", "indicator",
                                                              F.col("value").alias("_r"))
    cols = totals.filter(F.col("total_kind") == "column").select("ou", "period",
                                                                 F.col("value").alias("_c"))
    # All three totals are bounded by countries x indicators x years.
    return (cells.join(F.broadcast(grand), "ou", "left")
            .join(F.broadcast(rows), ["ou", "indicator"], "left")
            .join(F.broadcast(cols), ["ou", "period"], "left")
            .select("ou", "indicator", "period", "value",
                    F.try_divide(F.col("value"), F.col("_g")).alias("frac_total"),
                    F.try_divide(F.col("value"), F.col("_r")).alias("frac_row"),
                    F.try_divide(F.col("value"), F.col("_c")).alias("frac_col")))


def pivot_stats(combined: DataFrame, measure: str = "ou_concordance") -> DataFrame:
    """Counts, mean, median, sample variance and deviation, min and max per cell.

    The median is exact and computed without holding a cell in one buffer
    (``functions.quantiles.exact_median``); cells are few, so the join is small.
    """
    x = F.col(measure)
    key = ["ou", "indicator", "period"]
    stats = (combined.groupBy(*key)
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count(x).alias("n_values"),
                  F.count_distinct(x).alias("n_distinct"), F.avg(x).alias("mean"),
                  F.var_samp(x).alias("var_samp"), F.stddev_samp(x).alias("stddev_samp"),
                  F.min(x).alias("min_value"), F.max(x).alias("max_value")))
    medians = exact_median(combined, key, measure)
    return (stats.join(medians, key, "left")
            .select(*key, "n_rows", "n_values", "n_distinct", "mean", "median", "var_samp",
                    "stddev_samp", "min_value", "max_value"))



def _aggregator(name: str, measure: str, denominator: str | None):
    x = F.col(measure)
    menu = {
        "count": F.count(F.lit(1)),
        "count_unique": F.count_distinct(x),
        "list_unique": F.array_join(F.sort_array(F.collect_set(x.cast("string"))), ", "),
        "sum": F.sum(x),
        "average": F.avg(x),
        "var_samp": F.var_samp(x),
        "stddev_samp": F.stddev_samp(x),
        "min": F.min(x),
        "max": F.max(x),
    }
    if name in menu:
        return menu[name]
    if name == "sum_over_sum":
        if denominator is None:
            raise ValueError("sum_over_sum needs a denominator column")
        return F.try_divide(F.sum(x), F.sum(denominator))
    raise ValueError(f"unknown aggregator {name!r}")


def pivot_table(df: DataFrame, rows: Sequence[str], column: str, values: Sequence,
                measure: str, aggregator: str = "sum", denominator: str | None = None,
                order_by: str | None = None) -> DataFrame:
    """General pivot: one row per value combination of ``rows``, one column per
    entry of ``values`` (the distinct values of ``column`` to show).

    ``aggregator``: count, count_unique, list_unique, sum, average, median,
    var_samp, stddev_samp, min, max, first, last (by ``order_by``) or
    sum_over_sum (``measure`` over ``denominator``).  Each cell is aggregated once
    per (rows, column) group, then the small result is spread into columns.
    """
    if aggregator == "median":
        cells = exact_median(df, [*rows, column], measure, out="_cell")
        return cells.groupBy(*rows).agg(
            *[F.first(F.when(F.col(column) == F.lit(v), F.col("_cell")), ignorenulls=True)
              .alias(str(v)) for v in values])
    if aggregator in ("first", "last"):
        if order_by is None:
            raise ValueError("first/last need an order_by column")
        pick = F.min_by if aggregator == "first" else F.max_by
        agg = pick(F.col(measure), F.col(order_by))
    else:
        agg = _aggregator(aggregator, measure, denominator)
    cells = df.groupBy(*rows, column).agg(agg.alias("_cell"))
    return cells.groupBy(*rows).agg(
        *[F.first(F.when(F.col(column) == F.lit(v), F.col("_cell")), ignorenulls=True)
          .alias(str(v)) for v in values])


AGGREGATORS = {
    "Count": lambda x: F.count(F.lit(1)),
    "Count Unique Values": F.count_distinct,
    "Sum": F.sum,
    "Average": F.avg,
    "Minimum": F.min,
    "Maximum": F.max,
}


def pivot_with_totals(facts: DataFrame, rows: Sequence[str], columns: Sequence[str], measure: str,
                      aggregator: str) -> DataFrame:
    """The pivot in long form: cells, row, column and grand totals (``total_kind``), each
    aggregated over its own fact rows, because a median or a distinct count of a total
    doesn't follow from its cells.  A NULL field value is a group of its own.
    ``aggregator`` is one of AGGREGATORS or Median."""
    kept = {"cell": [*rows, *columns], "row": list(rows), "column": list(columns), "grand": []}
    fields = kept["cell"]
    kinds = facts.select(*fields, F.col(measure).cast("double").alias("_x"),
                         F.explode(F.array(*map(F.lit, kept))).alias("total_kind"))
    spread = kinds.select("total_kind", "_x", *[
        F.when(F.col("total_kind").isin([k for k, own in kept.items() if f in own]), F.col(f)).alias(f)
        for f in fields])
    key = ["total_kind", *fields]
    count = F.count(F.lit(1)).alias("n_rows")
    if aggregator != "Median":
        value = AGGREGATORS[aggregator](F.col("_x")).cast("double").alias("value")
        return spread.groupBy(*key).agg(value, count)
    medians = exact_median(spread, key, "_x", out="value").select(F.struct(*key).alias("_key"), "value")
    groups = spread.groupBy(*key).agg(count)
    return (groups.join(medians, F.struct(*key) == F.col("_key"), "left")
            .select(*key, "value", "n_rows"))
