"""Agreement of the two sources over the years, per site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignkit.functions.columns import count_if, similarity, sum_if


def constant_panel_concordance(facts: DataFrame, first: int = 2022, last: int = 2025) -> DataFrame:
    """Concordance per country, indicator and year of the sites that both sources report in every
    year from ``first`` to ``last``, beside that of all sites that both report in the year."""
    rows = facts.filter((F.col("reported_by") == "Both") & F.col("period").between(first, last))
    # A site has one row a year, so a full panel is as many rows as years.
    sites = (rows.groupBy("ou", "facility_uid", "indicator")
             .agg(F.collect_list(F.struct("period", "pepfar", (F.col("pepfar") * similarity()).alias("agreed"))).alias("years"))
             .select("ou", "indicator", (F.size("years") == last - first + 1).alias("panel"), F.explode("years").alias("year"))
             .select("ou", "indicator", "panel", "year.*"))
    panel = F.col("panel")
    return (sites.groupBy("ou", "indicator", "period").agg(
        count_if(panel).alias("panel_sites"),
        F.try_divide(sum_if(panel, "agreed"), sum_if(panel, "pepfar")).alias("panel_concordance"),
        F.count(F.lit(1)).alias("both_sites"), F.try_divide(F.sum("agreed"), F.sum("pepfar")).alias("concordance"))
        .filter("panel_sites > 0"))


def median_of(values: Column) -> Column:
    """The median of an array without NULLs: of an even number, the mean of the middle two."""
    n, ordered = F.size(values), F.array_sort(values)
    return (F.element_at(ordered, F.floor((n + 1) / 2).cast("int")) + F.element_at(ordered, F.ceil((n + 1) / 2).cast("int"))) / 2


def agreement_breaks(facts: DataFrame, min_drop: float = 0.3, side: int = 2) -> DataFrame:
    """Sites and indicators whose agreement fell at some year: of all ways to divide the years into an
    earlier and a later part of ``side`` years or more, the one where the median falls most."""
    series = (facts.filter(F.col("reported_by") == "Both").groupBy("facility_uid", "indicator")
              .agg(F.max("ou").alias("ou"), F.max("facility").alias("facility"),
                   F.array_sort(F.collect_list(F.struct("period", similarity().alias("s")))).alias("years"))
              .withColumn("n_years", F.size("years")).filter(F.col("n_years") >= 2 * side))

    def divided(at: Column) -> Column:
        """The fall first, so that the greatest of these is the break; then the earliest."""
        parts = F.slice("years", F.lit(1), at), F.slice("years", at + 1, F.col("n_years") - at)
        before, after = (median_of(F.transform(part, lambda y: y["s"])) for part in parts)
        return F.struct((before - after).alias("drop"), (-at).alias("at"), before.alias("s_before"), after.alias("s_after"))

    best = F.array_max(F.transform(F.sequence(F.lit(side), F.col("n_years") - side), divided))
    return (series.withColumn("best", best).filter(F.col("best.drop") >= min_drop)
            .select("facility_uid", "indicator", "ou", "facility",
                    F.element_at("years", 1 - F.col("best.at"))["period"].alias("break_period"),
                    "best.s_before", "best.s_after", "best.drop", "n_years"))
