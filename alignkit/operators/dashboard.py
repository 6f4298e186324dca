"""Measures dashboard per country, indicator and fiscal year.

Site coverage of each source, how much of the ministry volume the donor reports,
weighted concordance, absolute differences and the disaggregation status.  One
aggregation over the facts; the fact table has one row per facility and group, so
distinct facility counts are row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.functions.columns import (as_int_list, count_if, in_list, round_half_up, sum_if,
                                        thousands_text)
from alignkit.operators.adorn import latest_import_history

DASHBOARD_COLUMNS = ["ou", "indicator", "period", "disaggregation", "moh_sites", "pepfar_sites",
                     "both_sites", "pct_moh_supported", "pct_pepfar_not_in_moh",
                     "pct_results_supported", "weighted_concordance", "abs_diff",
                     "abs_diff_text", "abs_diff_mean"]

# Disaggregation levels in display order.
DISAGGREGATION_LEVELS = ["Fine", "Fine (65+)", "Fine (50+)", "Coarse", "No Mapping"]


def disaggregation_status(disag="has_disag_mapping", result="has_mapping_result_data"):
    """The disaggregation status unless missing or 'None', else the mapping result;
    one leading 'Data ' or 'Mapping ' is removed."""
    d, x = F.col(disag), F.col(result)
    chosen = F.when(d.isNull() | (d == "None"), x).otherwise(d)
    return F.regexp_replace(chosen, r"^(Data |Mapping )", "")


def dashboard(combined: DataFrame, import_history: DataFrame,
              indicators: Sequence[str] | None = None,
              periods: Sequence[int] | None = None) -> DataFrame:
    key = ["ou", "indicator", "period"]
    rb = F.col("reported_by")
    in_b, in_m, in_p = rb == "Both", rb.isin("Both", "MOH"), rb.isin("Both", "PEPFAR")
    g = (combined.filter(in_list("indicator", indicators) & in_list("period", as_int_list(periods)))
         .groupBy(*key)
         .agg(count_if(in_m).alias("moh_sites"), count_if(in_p).alias("pepfar_sites"),
              count_if(in_b).alias("both_sites"),
              sum_if(in_p, "pepfar").alias("_pepfar_sum"), sum_if(in_m, "moh").alias("_moh_sum"),
              sum_if(in_b, "ou_concordance").alias("_conc_sum"),
              sum_if(in_b, "absolute_difference").alias("_diff_sum")))
    no_sites = (F.col("moh_sites") == 0) | (F.col("pepfar_sites") == 0)
    pct_b_of_m = round_half_up(F.try_divide(F.col("both_sites"), F.col("moh_sites")) * 100, 2)
    pct_b_of_p = round_half_up(F.try_divide(F.col("both_sites"), F.col("pepfar_sites")) * 100, 2)
    results = F.when((F.col("_pepfar_sum") > 0) & (F.col("_moh_sum") > 0),
                     round_half_up(F.try_divide(F.col("_pepfar_sum"), F.col("_moh_sum")) * 100, 2))
    abs_diff = F.when(F.col("_diff_sum") > 0, F.col("_diff_sum"))
    g = (g.withColumn("pct_moh_supported", F.when(~no_sites, pct_b_of_m))
         .withColumn("pct_pepfar_not_in_moh",
                     F.when(~no_sites, round_half_up(F.abs(pct_b_of_p / 100 - 1) * 100, 2)))
         .withColumn("pct_results_supported", results)
         .withColumn("weighted_concordance",
                     F.when(F.col("_conc_sum") > 0, round_half_up(F.col("_conc_sum") * 100, 2)))
         .withColumn("abs_diff", abs_diff)
         .withColumn("abs_diff_text", thousands_text("abs_diff"))
         .withColumn("abs_diff_mean",
                     round_half_up(F.abs(F.try_divide(F.col("abs_diff"), F.col("both_sites"))), 0)))
    history = (latest_import_history(import_history)
               .select(F.col("ou_name").alias("ou"), "indicator", "period",
                       disaggregation_status().alias("disaggregation")))
    # The history is bounded by countries x indicators x years: broadcast.
    return g.join(F.broadcast(history), key, "left").select(*DASHBOARD_COLUMNS)


def dashboard_bands(dash: DataFrame) -> DataFrame:
    """Band the results-support percentage and the disaggregation status."""
    pct = F.col("pct_results_supported")
    band = F.when(pct >= 100, "over").when(pct >= 0, "within")
    level_ord = F.array_position(F.array(*[F.lit(v) for v in DISAGGREGATION_LEVELS]),
                                 F.col("disaggregation")).cast("int")
    level_ord = F.when(level_ord > 0, level_ord)
    return dash.select("ou", "indicator", "period", band.alias("results_band"),
                       F.when(level_ord.isNotNull(), F.col("disaggregation"))
                       .alias("disaggregation_level"),
                       level_ord.alias("level_ord"))

