"""Rows of the raw-data download and the pivot download."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.functions.columns import as_int_list, fixed_decimals_text, hierarchy_path, in_list
from alignkit.operators.pivot import PIVOT_YEARS
from alignkit.sources.dims import indicator_dim

EXPORT_COLUMNS = ["ou", "facility_uid", "indicator", "period", "moh", "pepfar", "reported_by",
                  "facility_hierarchy", "difference"]


def export_rows(combined: DataFrame, indicators: Sequence[str] | None = None,
                periods: Sequence[int] | None = None) -> DataFrame:
    """Fact rows passing the download filters, with the hierarchy path and the
    signed difference ``pepfar - moh`` (NULL unless both are present)."""
    return (combined.filter(in_list("indicator", indicators)
                            & in_list("period", as_int_list(periods)))
            .select("ou", "facility_uid", "indicator", "period", "moh", "pepfar", "reported_by",
                    hierarchy_path(facility="facility").alias("facility_hierarchy"),
                    (F.col("pepfar") - F.col("moh")).alias("difference")))


def pivot_lines(totals: DataFrame, years: Sequence[int] = PIVOT_YEARS) -> DataFrame:
    """Lines of the pivot download per country: one per indicator in display order,
    then ``Totals``; year columns and a ``Totals`` column, values with two decimals,
    NULL where the pivot has no value.  ``line`` orders the lines of a country."""
    dim = F.broadcast(indicator_dim(totals.sparkSession).select("indicator", "ord"))
    t = totals.withColumn("label", F.coalesce(F.col("indicator"), F.lit("Totals")))
    text = fixed_decimals_text("value", 2)
    wide = t.groupBy("ou", "label").agg(
        *[F.max(F.when(F.col("period") == y, text)).alias(str(y)) for y in years],
        F.max(F.when(F.col("period").isNull(), text)).alias("Totals"))
    return (wide.join(dim, wide.label == dim.indicator, "left")
            .withColumn("line", F.when(F.col("label") == "Totals", F.lit(10_000))
                        .otherwise(F.coalesce(F.col("ord"), F.lit(5_000))))
            .select("ou", "line", F.col("label").alias("indicator"),
                    *[str(y) for y in years], "Totals"))
