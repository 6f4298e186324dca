"""Facility-level views: scatter of volume against agreement, the site table, its
first page and search, donor-only follow-up lists and discordance rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alignkit.functions.columns import (as_int_list, fixed_decimals_text, hierarchy_path,
                                        in_list, similarity, whole_number_text)
from alignkit.functions.topk import rank_all, top_k_per_group

# Scatter quadrants: donor volume threshold and unweighted concordance threshold.
VOLUME_THRESHOLD = 100
CONCORDANCE_THRESHOLD = 0.90
# Rows per page of the site table.
PAGE_SIZE = 20


def scatter_points(combined: DataFrame, periods: Sequence[int] | None,
                   indicators: Sequence[str] | None = None) -> DataFrame:
    """'Both' rows of exactly one selected year whose unweighted concordance is not 1.

    Any other number of selected years gives an empty result.
    """
    periods = as_int_list(periods)
    if periods is None or len(set(periods)) != 1:
        periods = []
    unweighted = F.try_divide(F.col("ou_concordance"), F.col("ou_weighting"))
    return (combined.filter((F.col("reported_by") == "Both") & in_list("period", periods)
                            & in_list("indicator", indicators))
            .withColumn("unweighted_concordance", unweighted)
            .filter(F.col("unweighted_concordance").isNotNull()
                    & (F.col("unweighted_concordance") != 1))
            .select("ou", "facility", "facility_uid", "indicator", "period", "pepfar", "moh",
                    "unweighted_concordance"))


def quadrant(volume="pepfar", agreement="unweighted_concordance"):
    """Q1 high/high, Q2 low volume/high agreement, Q3 low/low, Q4 high volume/low
    agreement (the priority quadrant).  Boundary values count as high."""
    v, u = F.col(volume), F.col(agreement)
    high_v, high_u = v >= VOLUME_THRESHOLD, u >= CONCORDANCE_THRESHOLD
    return (F.when(high_v & high_u, "Q1").when(~high_v & high_u, "Q2")
            .when(~high_v & ~high_u, "Q3").when(high_v & ~high_u, "Q4"))


def quadrant_counts(points: DataFrame) -> DataFrame:
    return (points.withColumn("quadrant", quadrant())
            .groupBy("ou", "indicator", "quadrant")
            .agg(F.count(F.lit(1)).alias("n_sites"))
            .withColumn("priority", F.col("quadrant") == "Q4"))


def scatter_labels(points: DataFrame) -> DataFrame:
    """Hover text and the log10 donor volume of each scatter point."""
    label = F.concat(
        F.lit("Facility: "), F.col("facility"),
        F.lit("<br>Indicator: "), F.col("indicator"),
        F.lit("<br>Period: "), F.col("period").cast("string"),
        F.lit("<br>PEPFAR Reported Total: "), whole_number_text("pepfar"),
        F.lit("<br>MOH Reported Total: "), whole_number_text("moh"),
        F.lit("<br>Unweighted Concordance: "),
        fixed_decimals_text(F.col("unweighted_concordance") * 100, 2), F.lit("%"))
    log_pepfar = F.when(F.col("pepfar") > 0, F.log10("pepfar"))
    return points.select("facility_uid", "indicator", "period", label.alias("label"),
                         log_pepfar.alias("log_pepfar"))


SITE_COLUMNS = ["ou", "facility_uid", "facility_path", "indicator", "period", "moh", "pepfar",
                "difference"]


def site_table(combined: DataFrame, indicators: Sequence[str] | None = None,
               periods: Sequence[int] | None = None) -> DataFrame:
    """'Both' rows with the facility's hierarchy path and absolute difference."""
    return (combined.filter((F.col("reported_by") == "Both") & in_list("indicator", indicators)
                            & in_list("period", as_int_list(periods)))
            .select("ou", "facility_uid", hierarchy_path().alias("facility_path"), "indicator",
                    "period", "moh", "pepfar",
                    F.abs(F.col("pepfar") - F.col("moh")).alias("difference")))


def _page_order() -> list[Column]:
    """Largest difference first; ties by facility, indicator, year."""
    return [F.desc_nulls_last("difference"), F.asc("facility_uid"), F.asc("indicator"), F.asc("period")]


def site_pages(sites: DataFrame, page: int | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """The site table of each country in pages of ``size`` rows: one page or all."""
    ranked = rank_all(sites, ["ou"], _page_order())
    ranked = ranked.withColumn("page", F.floor((F.col("rank") - 1) / size).cast("int") + 1)
    if page is not None:
        ranked = ranked.filter(F.col("page") == page)
    return ranked.select("ou", "page", "rank", *[c for c in SITE_COLUMNS if c != "ou"])


def site_top_page(sites: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Per country, the ``k`` rows with the largest difference, ranked 1..k."""
    top = top_k_per_group(sites, ["ou"], _page_order(), k, salt_col="facility_uid")
    return top.select("ou", "rank", "facility_uid", "facility_path", "indicator", "period",
                      "moh", "pepfar", "difference")


def site_search(sites: DataFrame, query: str) -> DataFrame:
    """Rows whose text contains every word of ``query``, ignoring letter case.

    The row text is path, indicator, year and the three numbers (as whole
    numbers) joined by spaces; lower-casing is simple, accents are kept.
    """
    words = [w.lower() for w in query.split()]
    text = F.lower(F.concat_ws(" ", F.col("facility_path"), F.col("indicator"),
                               F.col("period").cast("string"), whole_number_text("moh"),
                               whole_number_text("pepfar"), whole_number_text("difference")))
    cond = F.lit(True)
    for w in words:
        cond = cond & F.coalesce(text.contains(F.lit(w)), F.lit(False))
    return sites.filter(cond).select(*SITE_COLUMNS)


def pepfar_only_sites(combined: DataFrame) -> DataFrame:
    """Donor-only rows in groups where the ministry reported other facilities.

    The group flag is an aggregation (bounded: one row per country-indicator-year)
    broadcast back onto the donor-only rows.
    """
    key = ["ou", "indicator", "period"]
    ministry_groups = (combined.filter(F.col("reported_by").isin("Both", "MOH"))
                       .select(*key).distinct())
    return (combined.filter(F.col("reported_by") == "PEPFAR")
            .join(F.broadcast(ministry_groups), key, "left_semi")
            .select("ou", "snu1", "snu2", "facility", "facility_uid", "indicator", "period",
                    "pepfar", "moh_id"))


def facility_discordance_rank(combined: DataFrame, k: int = 10) -> DataFrame:
    """Per country, indicator and year: facilities with the largest absolute
    difference (rank with ties, rank <= k) and their share of the group's total.

    Ties all keep their rank, so a group may return any number of rows.  Only its ``k``
    largest distinct differences, with their row counts, are ranked in one place.
    """
    key = ["ou", "indicator", "period"]
    both = combined.filter(F.col("reported_by") == "Both").select(
        *key, "facility_uid", "absolute_difference")
    totals = both.groupBy(*key).agg(F.sum("absolute_difference").alias("_group_diff"))
    sizes = both.groupBy(*key, "absolute_difference").agg(F.count(F.lit(1)).alias("_rows"))
    best = top_k_per_group(sizes, key, [F.desc("absolute_difference")], k,
                           salt_col="absolute_difference", rank_col="_place")
    larger = Window.partitionBy(*key).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (best.withColumn("rank", (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).cast("int"))
             .filter(F.col("rank") <= k).select(*key, "absolute_difference", "rank"))
    # Ranks and totals are bounded by countries x indicators x years (x k).
    return (both.join(F.broadcast(ranks), [*key, "absolute_difference"])
            .join(F.broadcast(totals), key, "left")
            .select(*key, "facility_uid", "absolute_difference", "rank",
                    F.try_divide(F.col("absolute_difference"), F.col("_group_diff")).alias("share")))


def persistent_discordant_sites(combined: DataFrame, years: int = 3,
                                threshold: float = 0.9) -> DataFrame:
    """Facilities whose sources disagree (similarity below ``threshold``) in each of
    their last ``years`` years reported by both.

    A (facility, indicator) group holds at most one row per fiscal year, so the
    per-group list below is bounded by the number of years.
    """
    both = (combined.filter(F.col("reported_by") == "Both")
            .withColumn("s", similarity("moh", "pepfar")))
    grouped = both.groupBy("facility_uid", "indicator").agg(
        F.first("ou").alias("ou"), F.first("facility").alias("facility"),
        F.count(F.lit(1)).alias("n_both_years"),
        F.sort_array(F.collect_list(F.struct("period", "s")), asc=False).alias("_hist"))
    last = F.slice("_hist", 1, years)
    out = (grouped.filter(F.col("n_both_years") >= years)
           .withColumn("_last", last)
           .filter(F.forall("_last", lambda x: x["s"] < threshold)))
    mean_s = F.aggregate("_last", F.lit(0.0), lambda acc, x: acc + x["s"]) / F.lit(float(years))
    return out.select("facility_uid", "indicator", "ou", "facility",
                      F.col("_last")[0]["period"].alias("last_period"),
                      "n_both_years", mean_s.alias("mean_similarity"))
