"""Approximate aggregates for quick dashboards over very large fact tables.

Both use sketches that merge map-side (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary of ``percentile_approx`` for quantiles), so a hot group
costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.functions.columns import similarity


def approx_site_counts(combined: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct facilities per country, indicator, year and provenance."""
    return (combined.groupBy("ou", "indicator", "period", "reported_by")
            .agg(F.approx_count_distinct("facility_uid", rsd=rsd).alias("n_sites_approx")))


def approx_concordance_quantiles(combined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles 1, 5 and 9 of facility similarity per indicator and year.

    With ``accuracy`` a, the rank error is at most n / a; each returned value is one
    of the group's values.
    """
    s = similarity("moh", "pepfar")
    rows = combined.filter(F.col("reported_by") == "Both").withColumn("s", s)
    g = rows.groupBy("indicator", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("s", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return g.select("indicator", "period", "n", F.col("_q")[0].alias("q10"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))
