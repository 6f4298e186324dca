"""Sites that report in several years and to several sources, from small stored summaries.

A summary is a theta sketch of the facilities of one country, indicator, year and source.  Sketches can be
united and intersected, so any choice of years and sources is answered from them alone, and a new
year only adds its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCHES = "ou string, indicator string, period int, source string, sites binary"
SIZE = 13  # a sketch keeps up to 2^13 hashes; fewer facilities are counted exactly


def site_sketches(facts: DataFrame) -> DataFrame:
    """One summary per country, indicator, year and source of the fact table."""
    values = F.array(*[F.struct(F.lit(name).alias("source"), F.col(column).isNotNull().alias("reported"))
                       for name, column in (("MOH", "moh"), ("PEPFAR", "pepfar"))])
    return (facts.select("ou", "indicator", "period", "facility_uid", F.explode(F.filter(values, lambda v: v["reported"])).alias("v"))
            .groupBy("ou", "indicator", "period", F.col("v.source").alias("source"))
            .agg(F.theta_sketch_agg("facility_uid", SIZE).alias("sites")))


def common_sites(sketches: DataFrame, periods: Sequence[int], sources: Sequence[str]) -> DataFrame:
    """Per country and indicator: about how many sites are in the summaries of all ``periods`` and
    ``sources``, and in any of them.  One that is missing makes the first number 0."""
    periods, sources = set(periods), set(sources)
    chosen = sketches.filter(F.col("period").isin(*periods) & F.col("source").isin(*sources))
    complete = F.count(F.lit(1)) == len(periods) * len(sources)
    return chosen.groupBy("ou", "indicator").agg(
        F.when(complete, F.theta_sketch_estimate(F.theta_intersection_agg("sites"))).otherwise(F.lit(0)).cast("long").alias("n_common_approx"),
        F.theta_sketch_estimate(F.theta_union_agg("sites", SIZE)).cast("long").alias("n_any_approx"))
