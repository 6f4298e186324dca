"""Results as they stood at each of several release dates, from one pass over the raw values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.functions.columns import count_if, similarity, sum_if
from alignkit.operators import adorn, ingest
from alignkit.sources.tables import Inputs

GROUP = ["release", "ou", "indicator", "period"]
RESULT = ("release timestamp, ou string, indicator string, period int, n_sites bigint, both_sites bigint, "
          "moh_total double, pepfar_total double, concordance double")


def revisions_in_force(values: DataFrame, releases: Sequence[dt.datetime]) -> DataFrame:
    """The revisions of every key that some release shows, each with the releases (numbers
    ``since`` to before ``until``) in which it is the current one.

    A row first counts at the earliest release after its update.  Of the rows that first count at
    one release the latest is kept; it holds until a later release has a newer one.
    """
    since = F.lit(len(releases))
    for number in reversed(range(len(releases))):
        since = F.when(F.col("last_updated") < F.lit(releases[number]), number).otherwise(since)
    latest = F.max(F.struct("last_updated", "value", "ou_uid")).alias("cur")
    steps = (values.withColumn("since", since).filter(F.col("since") < len(releases))
             .groupBy(*ingest.VALUE_KEY, "since").agg(latest)
             .groupBy(*ingest.VALUE_KEY).agg(F.array_sort(F.collect_list(F.struct("since", "cur"))).alias("steps")))
    # A key has one step per release at most.
    spans = F.transform("steps", lambda step, i: F.struct(
        step["since"].alias("since"), step["cur"].alias("cur"),
        F.coalesce(F.get("steps", i + 1)["since"], F.lit(len(releases))).alias("until")))
    return (steps.select(*ingest.VALUE_KEY, F.explode(spans).alias("span"))
            .select(*ingest.VALUE_KEY, "span.cur.*", "span.since", "span.until"))


def results_by_release(inputs: Inputs, flat: DataFrame, releases: Sequence[dt.datetime]) -> DataFrame:
    """Per release, country, indicator and year: sites, totals and weighted concordance of the
    sites that both sources report.  ``releases`` are instants with a time zone."""
    releases = sorted(set(releases))
    if not releases:
        return inputs.spark.createDataFrame([], RESULT)
    rows = ingest.with_validation(revisions_in_force(inputs.indicator_values, releases), inputs.facilities,
                                  inputs.data_elements).filter(F.col("reason").isNull())

    def total(source: str, number: int):
        in_force = (F.col("since") <= number) & (F.col("until") > number)
        return sum_if((F.col("source") == source) & in_force, "value")

    # One column per release and source: a fact's values are shuffled once, not once per release.
    facts = rows.groupBy(*adorn.FACT_KEY).agg(*[
        F.struct(total("MOH", i).alias("moh"), total("PEPFAR", i).alias("pepfar")).alias(f"r{i}")
        for i in range(len(releases))])
    shown = F.array(*[F.struct(F.lit(release).alias("release"), f"r{i}.moh", f"r{i}.pepfar")
                      for i, release in enumerate(releases)])
    facts = (facts.join(flat.select("facility_uid", "ou", "ou_uid"), "facility_uid")
             .select("ou", "ou_uid", "indicator", "period", F.explode(shown).alias("one"))
             .select("ou", "ou_uid", "indicator", "period", "one.*")
             .filter(F.col("moh").isNotNull() | F.col("pepfar").isNotNull()))
    both = F.col("moh").isNotNull() & F.col("pepfar").isNotNull()
    countries = facts.groupBy(*GROUP, "ou_uid").agg(
        F.count(F.lit(1)).alias("n_sites"), count_if(both).alias("both_sites"), sum_if(both, "moh").alias("moh_total"),
        sum_if(both, "pepfar").alias("pepfar_total"), F.sum(F.col("pepfar") * similarity()).alias("_agreed"))
    # Weights belong to a country's unit, results to its name.
    countries = countries.withColumn("concordance", F.try_divide("_agreed", "pepfar_total"))
    some = countries.withColumn("_any", F.col("both_sites") > 0)
    return some.groupBy(*GROUP).agg(
        F.sum("n_sites").alias("n_sites"), F.sum("both_sites").alias("both_sites"), F.sum("moh_total").alias("moh_total"),
        F.sum("pepfar_total").alias("pepfar_total"),
        F.when(count_if(F.col("_any") & F.col("concordance").isNull()) == 0, F.sum("concordance")).alias("concordance"))
