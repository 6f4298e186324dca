"""All reports of every participating country, published in one run.

Each report is one table for all countries, written with a folder per country.  A run
appends a snapshot that hides the one before, so readers never see a half-written run and
a rerun replaces the reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.columns import as_int_list, in_list
from alignkit.operators import adorn, export, hierarchy, integrity, pivot, sites, summaries
from alignkit.operators.dashboard import dashboard
from alignkit.plans import fetch
from alignkit.plans.changelog import ChangeLog
from alignkit.session import new_output_dir
from alignkit.sources.dims import INDICATOR_CODES
from alignkit.sources.tables import Inputs

YEARS = list(range(2018, 2028))
FILTERED = ["indicator_table", "matching_summary", "concordance_trend", "dashboard", "site_table", "export_rows"]


def report_tables(facts: DataFrame, inputs: Inputs) -> dict[str, DataFrame]:
    """The reports over all countries, with the country's name in ``ou``."""
    history = inputs.import_history
    summary = summaries.country_summary(facts, history)
    flat = hierarchy.flatten_org_hierarchy(inputs.facilities, inputs.org_units)
    return {
        "indicator_table": summaries.indicator_table(summary),
        "matching_summary": summaries.matching_summary(facts, history),
        "concordance_trend": summaries.concordance_trend(summary),
        "dashboard": dashboard(facts, history),
        "site_table": sites.site_table(facts),
        "export_rows": export.export_rows(facts),
        "pivot_totals": pivot.pivot_totals(facts),
        "null_ids": integrity.null_ids(flat, inputs.site_attributes).withColumnRenamed("level3", "ou"),
        "duplicate_ids": integrity.duplicate_ids(flat, inputs.site_attributes)
        .withColumnRenamed("country_name", "ou"),
    }


def countries_with_data(facts: DataFrame, inputs: Inputs) -> DataFrame:
    """(ou, has_data) of the participating countries: data are facts or EMR flags."""
    flat = hierarchy.flatten_org_hierarchy(inputs.facilities, inputs.org_units)
    emr = adorn.emr_presence(inputs.emr_values, inputs.data_elements, inputs.periods)
    found = (facts.select("ou").distinct()
             .union(emr.join(flat.select("facility_uid", "ou"), "facility_uid").select("ou").distinct()).distinct())
    return (inputs.countries.select(F.col("ou_name").alias("ou")).distinct()
            .join(found.withColumn("has_data", F.lit(True)), "ou", "left")
            .select("ou", F.coalesce("has_data", F.lit(False)).alias("has_data")))


def report_log(spark: SparkSession, out_dir: str, report: str, columns: DataFrame) -> ChangeLog:
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema)
    return ChangeLog(spark, f"{out_dir}/{report}", ddl, partition_by=("ou",))


def publish_country_reports(spark: SparkSession, data_dir: str,
                            indicators: Sequence[str] | None = INDICATOR_CODES,
                            periods: Sequence[int] | None = YEARS,
                            out_dir: str | None = None) -> DataFrame:
    """Publish the reports of every participating country under the filter panel's choice;
    returns the rows written per country and report.  Countries without data get none."""
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "reports")
    facts = fetch.build_combined_data(spark, data_dir)
    countries = countries_with_data(facts, inputs).collect()  # participating countries: a fixed list
    with_data = [r["ou"] for r in countries if r["has_data"]]
    chosen = in_list("indicator", indicators) & in_list("period", as_int_list(periods))
    run, counts = uuid.uuid4().hex, []
    for report, table in report_tables(facts, inputs).items():
        rows = table.filter(in_list("ou", with_data))
        if report in FILTERED:
            rows = rows.filter(chosen)
        if report == "dashboard":  # latest year first
            rows = rows.repartition("ou").sortWithinPartitions("ou", F.desc("period"), "indicator")
        log = report_log(spark, out_dir, report, rows)
        log.append(rows, run, kind="snapshot")
        counts.append(log.entries().groupBy("ou").agg(F.count(F.lit(1)).alias("n_rows"))
                      .withColumn("report", F.lit(report)))
    expected = [(ou, report) for ou in with_data for report in [*FILTERED, "pivot_totals", "null_ids", "duplicate_ids"]]
    expected += [(r["ou"], "no_data") for r in countries if not r["has_data"]]
    return (spark.createDataFrame(expected, "ou string, report string")
            .join(reduce(DataFrame.unionByName, counts), ["ou", "report"], "left")
            .select("ou", "report", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
