"""Adorn clean values: both sources side by side, EMR use, attributes, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_KEY = ["facility_uid", "indicator", "period"]


def reported_by(moh: str | Column = "moh", pepfar: str | Column = "pepfar") -> Column:
    """'Both' when both sources have a value, else the source that has one."""
    m = F.col(moh) if isinstance(moh, str) else moh
    p = F.col(pepfar) if isinstance(pepfar, str) else pepfar
    return (F.when(m.isNotNull() & p.isNotNull(), "Both")
            .when(m.isNotNull(), "MOH")
            .when(p.isNotNull(), "PEPFAR"))


def adorn_indicator_data(clean: DataFrame) -> DataFrame:
    """One row per (facility, indicator, fiscal year): ``moh``, ``pepfar``, provenance.

    Disaggregates are summed away.  A source without rows gives NULL; a sum of
    zeros stays 0.  The conditional sums combine map-side before the shuffle.
    """
    agg = clean.groupBy(*FACT_KEY).agg(
        F.min("ou_uid").alias("ou_uid"),
        F.sum(F.when(F.col("source") == "MOH", F.col("value"))).alias("moh"),
        F.sum(F.when(F.col("source") == "PEPFAR", F.col("value"))).alias("pepfar"))
    return agg.select("facility_uid", "ou_uid", "indicator", "period", "moh", "pepfar",
                      reported_by().alias("reported_by"))


def values_by_disaggregate(clean: DataFrame, category_combos: DataFrame) -> DataFrame:
    """The side-by-side view kept per disaggregate, with the disaggregate name."""
    key = FACT_KEY + ["coc_uid"]
    agg = clean.groupBy(*key).agg(
        F.max(F.when(F.col("source") == "MOH", F.col("value"))).alias("moh"),
        F.max(F.when(F.col("source") == "PEPFAR", F.col("value"))).alias("pepfar"))
    # category_combos is a fixed-size dimension.
    names = F.broadcast(category_combos.select("coc_uid", "coc_name"))
    return (agg.join(names, "coc_uid", "left")
            .select("facility_uid", "indicator", "period", "coc_uid", "coc_name", "moh",
                    "pepfar", reported_by().alias("reported_by")))


def emr_presence(emr_values: DataFrame, data_elements: DataFrame, periods: DataFrame) -> DataFrame:
    """Whether a facility uses an electronic medical record, per indicator and year.

    Only EMR data elements and known periods count; repeats and the disaggregate
    are irrelevant because the result is "any value above 0".  Keys whose values
    are all missing give no row.
    """
    # Both dimensions have a fixed size and unique ids: bounded broadcasts.
    elements = F.broadcast(data_elements.filter(F.col("source") == "EMR")
                           .select("de_uid", "indicator"))
    pes = F.broadcast(periods.select("pe_uid", F.col("fiscal_year").alias("period")))
    rows = (emr_values.filter(F.col("value").isNotNull())
            .join(elements, "de_uid").join(pes, "pe_uid"))
    return (rows.groupBy(*FACT_KEY).agg(F.max(F.col("value") > 0).alias("emr_present")))


def clean_site_attributes(site_attributes: DataFrame) -> DataFrame:
    """One row per facility; repeated rows of a facility are identical copies."""
    return (site_attributes.dropDuplicates(["facility_uid"])
            .select("facility_uid", "moh_id", "longitude", "latitude"))


def latest_import_history(import_history: DataFrame) -> DataFrame:
    """One row per (country name, fiscal year, indicator); repeats are copies."""
    return (import_history.dropDuplicates(["ou_name", "period", "indicator"])
            .select("ou_name", "period", "indicator", "has_disag_mapping",
                    "has_mapping_result_data", "has_results_data", "imported_at"))
