"""Concordance below and beside the country: provinces (SNU1), districts (SNU2),
EMR use, the hierarchy rollup in one result, and ministry coverage per district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.functions.columns import count_if, similarity, strict_sum


def _both(combined: DataFrame) -> DataFrame:
    return combined.filter(F.col("reported_by") == "Both")


def concordance_by_snu1(combined: DataFrame) -> DataFrame:
    return (_both(combined)
            .groupBy("ou_uid", "snu1_uid", "indicator", "period")
            .agg(F.first("ou").alias("ou"), F.first("snu1").alias("snu1"),
                 F.count(F.lit(1)).alias("both_sites"), F.sum("moh").alias("moh_total"),
                 F.sum("pepfar").alias("pepfar_total"),
                 strict_sum("snu1_concordance").alias("concordance"))
            .select("ou_uid", "ou", "snu1_uid", "snu1", "indicator", "period", "both_sites",
                    "moh_total", "pepfar_total", "concordance"))


def concordance_by_snu2(combined: DataFrame) -> DataFrame:
    return (_both(combined)
            .groupBy("ou_uid", "snu1_uid", "snu2_uid", "indicator", "period")
            .agg(F.first("ou").alias("ou"), F.first("snu1").alias("snu1"),
                 F.first("snu2").alias("snu2"),
                 F.count(F.lit(1)).alias("both_sites"), F.sum("moh").alias("moh_total"),
                 F.sum("pepfar").alias("pepfar_total"),
                 strict_sum("snu2_concordance").alias("concordance"))
            .select("ou_uid", "ou", "snu1_uid", "snu1", "snu2_uid", "snu2", "indicator", "period",
                    "both_sites", "moh_total", "pepfar_total", "concordance"))


def concordance_by_emr(combined: DataFrame) -> DataFrame:
    return (_both(combined)
            .groupBy("ou", "indicator", "period", "emr_present")
            .agg(F.count(F.lit(1)).alias("both_sites"), F.sum("pepfar").alias("pepfar_total"),
                 strict_sum("emr_concordance").alias("concordance"))
            .select("ou", "indicator", "period", "emr_present", "both_sites", "pepfar_total",
                    "concordance"))


def concordance_rollup(combined: DataFrame) -> DataFrame:
    """District, province, country and all-country concordance in one result:
    sum(pepfar * s) / sum(pepfar) per group.  The facts are summed per district first,
    and the larger groups are built from those sums."""
    rows = (_both(combined).withColumn("_ps", F.col("pepfar") * similarity("moh", "pepfar"))
            .groupBy("ou_uid", "snu1_uid", "snu2_uid", "indicator", "period")
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum("pepfar").alias("pepfar"),
                 F.sum("moh").alias("moh"), F.sum("_ps").alias("_ps")))
    sets = [["ou_uid", "snu1_uid", "snu2_uid", "indicator", "period"],
            ["ou_uid", "snu1_uid", "indicator", "period"],
            ["ou_uid", "indicator", "period"],
            ["indicator", "period"]]
    g = rows.groupingSets(sets, "ou_uid", "snu1_uid", "snu2_uid", "indicator", "period").agg(
        (F.grouping("ou_uid") * 4 + F.grouping("snu1_uid") * 2 + F.grouping("snu2_uid"))
        .alias("_gid"),
        F.sum("_rows").alias("both_sites"), F.sum("pepfar").alias("pepfar_total"),
        F.sum("moh").alias("moh_total"), F.sum("_ps").alias("_ps_total"))
    level = (F.when(F.col("_gid") == 0, "snu2").when(F.col("_gid") == 1, "snu1")
             .when(F.col("_gid") == 3, "ou").otherwise("all"))
    return g.select(level.alias("level"), "ou_uid", "snu1_uid", "snu2_uid", "indicator", "period",
                    "both_sites", "pepfar_total", "moh_total",
                    F.try_divide(F.col("_ps_total"), F.col("pepfar_total")).alias("concordance"))


def moh_coverage_by_snu2(combined: DataFrame) -> DataFrame:
    """Share of donor-reporting facilities of a district that the ministry reports too.

    A facility appears once per (district, indicator, year) in the fact table, so
    distinct facility counts are conditional row counts.
    """
    rb = F.col("reported_by")
    return (combined.groupBy("ou_uid", "snu1_uid", "snu2_uid", "indicator", "period")
            .agg(F.first("ou").alias("ou"), F.first("snu2").alias("snu2"),
                 count_if(rb.isin("Both", "PEPFAR")).alias("pepfar_sites"),
                 count_if(rb == "Both").alias("both_sites"),
                 count_if(rb == "MOH").alias("moh_only_sites"))
            .withColumn("coverage", F.try_divide(F.col("both_sites"), F.col("pepfar_sites")))
            .select("ou_uid", "ou", "snu1_uid", "snu2_uid", "snu2", "indicator", "period",
                    "pepfar_sites", "both_sites", "moh_only_sites", "coverage"))


def emr_concordance_gap(combined: DataFrame) -> DataFrame:
    """Does EMR use go with better agreement?  Per country, indicator and year: the
    donor-weighted concordance of 'Both' sites that use an EMR and of those that do
    not (sites with unknown EMR use are left out), and the difference."""
    both = _both(combined)
    emr, no_emr = F.col("emr_present") == F.lit(True), F.col("emr_present") == F.lit(False)
    ps = F.col("pepfar") * similarity("moh", "pepfar")

    def weighted(cond):
        return F.try_divide(F.sum(F.when(cond, ps)), F.sum(F.when(cond, F.col("pepfar"))))
    g = both.groupBy("ou", "indicator", "period").agg(
        count_if(emr).alias("emr_sites"), count_if(no_emr).alias("non_emr_sites"),
        weighted(emr).alias("emr_concordance"), weighted(no_emr).alias("non_emr_concordance"))
    return g.withColumn("gap", F.col("emr_concordance") - F.col("non_emr_concordance"))


def concordance_by_disaggregate(by_disaggregate: DataFrame, flat: DataFrame) -> DataFrame:
    """Which disaggregates (age/sex/result groups) the two sources disagree on: per
    country, indicator, year and disaggregate, the donor-weighted similarity of the
    facility-disaggregate values reported by both sources."""
    rows = (by_disaggregate.filter(F.col("reported_by") == "Both")
            .join(flat.select("facility_uid", "ou_uid", "ou"), "facility_uid")
            .withColumn("_ps", F.col("pepfar") * similarity("moh", "pepfar")))
    return (rows.groupBy("ou_uid", "indicator", "period", "coc_uid")
            .agg(F.first("ou").alias("ou"), F.first("coc_name").alias("coc_name"),
                 F.count(F.lit(1)).alias("both_sites"), F.sum("pepfar").alias("pepfar_total"),
                 F.sum("moh").alias("moh_total"), F.sum("_ps").alias("_ps_total"))
            .select("ou_uid", "ou", "indicator", "period", "coc_uid", "coc_name", "both_sites",
                    "pepfar_total", "moh_total",
                    F.try_divide(F.col("_ps_total"), F.col("pepfar_total")).alias("concordance")))
