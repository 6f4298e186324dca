"""Country summaries, the concordance table and the trend series.

All summaries read the fact table and are aggregated per (country, indicator,
fiscal year), which is a small result (bounded by countries x indicators x years),
so the only expensive work is the partial aggregation over the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alignkit.functions.columns import as_int_list, in_list, round_half_up, strict_sum
from alignkit.operators.adorn import latest_import_history
from alignkit.sources.dims import VIRAL_LOAD_FIRST_YEAR, VIRAL_LOAD_INDICATORS, indicator_dim

SUMMARY_KEY = ["ou", "indicator", "period"]
HISTORY_COLUMNS = ["has_disag_mapping", "has_mapping_result_data", "has_results_data"]


def _filters(ou_col: str, ou: str | None, indicators, periods):
    cond = in_list("indicator", indicators) & in_list("period", as_int_list(periods))
    if ou is not None:
        cond = cond & (F.col(ou_col) == F.lit(ou))
    return cond


def _history(import_history: DataFrame, ou, indicators, periods) -> DataFrame:
    return (latest_import_history(import_history)
            .filter(_filters("ou_name", ou, indicators, periods))
            .select(F.col("ou_name").alias("_h_ou"), F.col("indicator").alias("_h_indicator"),
                    F.col("period").alias("_h_period"), *HISTORY_COLUMNS))


def _full_join_history(groups: DataFrame, history: DataFrame) -> DataFrame:
    """Full outer join on (country, indicator, year); keys match NULL to NULL."""
    cond = [groups["ou"].eqNullSafe(history["_h_ou"]),
            groups["indicator"].eqNullSafe(history["_h_indicator"]),
            groups["period"].eqNullSafe(history["_h_period"])]
    joined = groups.join(history, cond, "full")
    return (joined
            .withColumn("ou", F.coalesce("ou", "_h_ou"))
            .withColumn("indicator", F.coalesce("indicator", "_h_indicator"))
            .withColumn("period", F.coalesce("period", "_h_period"))
            .drop("_h_ou", "_h_indicator", "_h_period"))


def country_summary(combined: DataFrame, import_history: DataFrame, ou: str | None = None,
                    indicators: Sequence[str] | None = None,
                    periods: Sequence[int] | None = None) -> DataFrame:
    """Totals and weighted concordance of 'Both' rows per country, indicator, year,
    fully joined with the ministry import history.

    The optional filters use only join keys, so they are applied to both inputs
    before the join (Catalyst does not push them through a full outer join).
    """
    cond = _filters("ou", ou, indicators, periods)
    groups = (combined.filter((F.col("reported_by") == "Both") & cond)
              .groupBy(*SUMMARY_KEY)
              .agg(F.sum("moh").alias("moh_total"), F.sum("pepfar").alias("pepfar_total"),
                   F.count(F.lit(1)).alias("moh_aligned"),
                   strict_sum("ou_concordance").alias("concordance")))
    out = _full_join_history(groups, _history(import_history, ou, indicators, periods))
    return out.select(*SUMMARY_KEY, "moh_total", "pepfar_total", "moh_aligned", "concordance",
                      *HISTORY_COLUMNS)


def matching_summary(combined: DataFrame, import_history: DataFrame, ou: str | None = None,
                     indicators: Sequence[str] | None = None,
                     periods: Sequence[int] | None = None) -> DataFrame:
    """Per country, indicator, year and provenance: site count, totals, concordance.

    A history row attaches to every provenance group of its key; a history row
    without facts gives one row with NULL provenance and measures.
    """
    cond = _filters("ou", ou, indicators, periods)
    groups = (combined.filter(cond)
              .groupBy(*SUMMARY_KEY, "reported_by")
              .agg(F.count(F.lit(1)).alias("site_count"),
                   strict_sum("moh").alias("moh_total"),
                   strict_sum("pepfar").alias("pepfar_total"),
                   strict_sum("ou_concordance").alias("concordance")))
    out = _full_join_history(groups, _history(import_history, ou, indicators, periods))
    return out.select(*SUMMARY_KEY, "reported_by", "site_count", "moh_total", "pepfar_total",
                      "concordance", *HISTORY_COLUMNS)


SITE_TYPES = {
    "Both": "Facilities reporting to both MOH and PEPFAR",
    "PEPFAR": "Facilities reporting to PEPFAR only",
}


def reporting_counts(matching: DataFrame, ou: str, periods: Sequence[int]) -> DataFrame:
    """Sites reporting each indicator to both sources versus to the donor only, for
    one country and a single fiscal year; empty unless exactly one year is selected
    and it has donor-only rows.

    The selection is one country's rows of an already aggregated summary (at most
    indicators x provenance x selected years), so the whole-selection window below
    works on a bounded number of rows.
    """
    s = matching.filter((F.col("ou") == F.lit(ou)) & in_list("period", as_int_list(periods)))
    whole = Window.partitionBy()
    s = (s.withColumn("_n_periods", F.size(F.collect_set("period").over(whole)))
         .withColumn("_max_period", F.max("period").over(whole)))
    s = s.withColumn("_pepfar_at_max", F.max(
        (F.col("reported_by") == "PEPFAR") & (F.col("period") == F.col("_max_period"))).over(whole))
    keep = ((F.col("_n_periods") == 1) & F.coalesce(F.col("_pepfar_at_max"), F.lit(False))
            & F.col("reported_by").isin("Both", "PEPFAR"))
    site_type = F.when(F.col("reported_by") == "Both", SITE_TYPES["Both"]).otherwise(SITE_TYPES["PEPFAR"])
    return (s.filter(keep)
            .groupBy("indicator", "reported_by")
            .agg(F.max("_max_period").alias("period"),
                 F.coalesce(F.sum("site_count"), F.lit(0)).cast("long").alias("site_count"))
            .withColumn("site_type", site_type)
            .select("indicator", "reported_by", "period", "site_count", "site_type"))


def mapping_status(period="period", moh_total="moh_total", disag="has_disag_mapping",
                   result="has_mapping_result_data"):
    """Ministry mapping status: fixed cascade, first match wins.

    From fiscal year 2022 on the recorded mapping result is shown as is.  Before,
    a missing ministry total with a missing disaggregation status gives NULL (the
    test itself is undecided), then: no total and Coarse/Fine -> 'Mapping ...';
    status missing or 'None' -> 'No Mapping'; Fine/Coarse -> 'Data ...'; else the
    recorded result.
    """
    p, m, d, x = F.col(period), F.col(moh_total), F.col(disag), F.col(result)
    return (F.when(p >= VIRAL_LOAD_FIRST_YEAR, x)
            .when(m.isNull() & d.isNull(), F.lit(None).cast("string"))
            .when(m.isNull() & (d == "Coarse"), "Mapping Coarse")
            .when(m.isNull() & (d == "Fine"), "Mapping Fine")
            .when(d.isNull() | (d == "None"), "No Mapping")
            .when(d == "Fine", "Data Fine")
            .when(d == "Coarse", "Data Coarse")
            .otherwise(x))


def indicator_table(summary: DataFrame) -> DataFrame:
    """Concordance table with the mapping status, older viral-load rows removed,
    ordered by country, indicator display order, year."""
    dim = F.broadcast(indicator_dim(summary.sparkSession).select("indicator", "ord"))
    old_viral_load = (F.coalesce(F.col("indicator").isin(VIRAL_LOAD_INDICATORS), F.lit(False))
                      & (F.col("period") < VIRAL_LOAD_FIRST_YEAR))
    return (summary.filter(~old_viral_load)
            .withColumn("mapping", mapping_status())
            .join(dim, "indicator", "left")
            .select("ou", "indicator", "ord", "period", "mapping", "pepfar_total", "moh_total",
                    "moh_aligned", "concordance")
            .orderBy(F.asc_nulls_last("ou"), F.asc_nulls_last("ord"), F.asc_nulls_last("period"),
                     F.asc_nulls_last("indicator")))


def concordance_trend(summary: DataFrame) -> DataFrame:
    """Weighted concordance by year per country and indicator (as percent too)."""
    return (summary.filter(F.col("concordance").isNotNull())
            .select(*SUMMARY_KEY, "concordance",
                    round_half_up(F.col("concordance") * 100, 2).alias("concordance_pct")))


def trend_bounds(summary: DataFrame) -> DataFrame:
    """First and last year per country and the concordance floor to a tenth."""
    return (summary.groupBy("ou")
            .agg(F.min("period").alias("min_period"), F.max("period").alias("max_period"),
                 F.min("concordance").alias("_m"))
            .select("ou", "min_period", "max_period",
                    (F.floor(F.col("_m") * 10) / 10).cast("double").alias("y_min")))


def history_fact_gaps(summary: DataFrame) -> DataFrame:
    """Whether a country-indicator-year has facts and history, facts only, or history only."""
    has_history = F.col("has_results_data").isNotNull()
    status = (F.when(F.col("moh_aligned").isNull(), "history_only")
              .when(~has_history, "facts_only")
              .otherwise("matched"))
    return summary.select(*SUMMARY_KEY, status.alias("status"))


def concordance_yoy_change(summary: DataFrame) -> DataFrame:
    """Change against the previous fiscal year with a concordance, per country and
    indicator (a window over the small summary, partitioned by country and indicator)."""
    rows = summary.filter(F.col("concordance").isNotNull()).select(*SUMMARY_KEY, "concordance")
    w = Window.partitionBy("ou", "indicator").orderBy("period")
    return (rows.withColumn("prev_period", F.lag("period").over(w))
            .withColumn("prev_concordance", F.lag("concordance").over(w))
            .withColumn("change", F.col("concordance") - F.col("prev_concordance"))
            .select(*SUMMARY_KEY, "concordance", "prev_period", "prev_concordance", "change"))

