"""What revised, late and implausible values do to the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignkit.functions.columns import count_if, similarity

FACT = ["facility_uid", "indicator", "period"]
GROUP = ["ou", "indicator", "period"]
TOLERANCE = 1e-9  # relative; sums of the same values may differ by less


def _differs(a: Column, b: Column) -> Column:
    far = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(far)


def restated_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per country, indicator and year: which facilities' figures changed between two
    builds of the fact table, and the weighted concordance in both."""
    def side(facts: DataFrame, name: str) -> DataFrame:
        return facts.select(*GROUP, "facility_uid", F.struct(
            "moh", "pepfar", "reported_by", "ou_concordance").alias(name))

    rows = side(old, "old").join(side(new, "new"), [*GROUP, "facility_uid"], "full")
    in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    changed = (in_old != in_new) | _differs(F.col("old.moh"), F.col("new.moh")) \
        | _differs(F.col("old.pepfar"), F.col("new.pepfar"))

    def concordance(name: str) -> Column:
        """Of the rows reported by both sources; NULL when there are none or any has none."""
        both, value = F.col(f"{name}.reported_by") == "Both", F.col(f"{name}.ou_concordance")
        return F.when(count_if(both) == count_if(both & value.isNotNull()), F.sum(F.when(both, value)))

    groups = rows.groupBy(*GROUP).agg(
        count_if(in_old).alias("_old"), count_if(in_new).alias("_new"),
        F.count(F.lit(1)).alias("n_sites"), count_if(changed).alias("n_changed"),
        concordance("old").alias("old_concordance"), concordance("new").alias("new_concordance"))
    status = (F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "withdrawn")
              .when(F.col("n_changed") > 0, "restated").otherwise("unchanged"))
    return groups.select(*GROUP, status.alias("status"), "n_sites", "n_changed", "old_concordance",
                         "new_concordance")


def suspect_values(clean: DataFrame, factor: float = 100.0) -> DataFrame:
    """Clean values at least ``factor`` times the median of the same site, element and
    disaggregate in other years (two at least), with that median.

    A site has one clean value per year, so the list below is as long as the years.
    """
    series = ["facility_uid", "de_uid", "coc_uid"]
    rows = clean.groupBy(*series).agg(
        F.collect_list(F.struct("period", "value", "indicator", "source")).alias("_all"))
    rows = rows.filter(F.size("_all") > 2).select(*series, "_all", F.explode("_all").alias("_own"))
    others = F.array_sort(F.transform(F.filter("_all", lambda x: x["period"] != F.col("_own.period")),
                                      lambda x: x["value"]))
    rows = rows.withColumn("_others", others).withColumn("_n", F.size("_others"))
    low, high = F.floor((F.col("_n") + 1) / 2).cast("int"), F.ceil((F.col("_n") + 1) / 2).cast("int")
    median = (F.element_at("_others", low) + F.element_at("_others", high)) / 2
    return (rows.select(*series, F.col("_own.period").alias("period"), F.col("_own.indicator").alias("indicator"),
                        F.col("_own.source").alias("source"), F.col("_own.value").alias("value"), median.alias("median"))
            .filter((F.col("median") > 0) & (F.col("value") >= factor * F.col("median"))))


def concordance_without(facts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Weighted concordance per country, indicator and year of the sites that both sources
    report, with and without the sites that have a suspect value."""
    flagged = suspects.select(*FACT).distinct().withColumn("_out", F.lit(True))
    rows = (facts.filter(F.col("reported_by") == "Both").join(flagged, FACT, "left")
            .withColumn("_ps", F.col("pepfar") * similarity("moh", "pepfar")))
    kept = F.col("_out").isNull()
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("both_sites"), count_if(~kept).alias("n_excluded"),
        F.try_divide(F.sum("_ps"), F.sum("pepfar")).alias("concordance"),
        F.try_divide(F.sum(F.when(kept, F.col("_ps"))), F.sum(F.when(kept, F.col("pepfar"))))
        .alias("screened_concordance"))
