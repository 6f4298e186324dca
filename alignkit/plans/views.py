"""Read-only jobs over one data folder.

Each function builds its result lazily from the raw tables: Spark plans the whole
chain (ingestion, fact table, view) as one query, prunes the columns the view does
not need and pushes its filters into the scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.operators import (access, adorn, approx, combine, dashboard as dash, geo,
                                hierarchy, imputation, integrity, pivot, revisions, sites,
                                summaries, weights)
from alignkit.plans import changes
from alignkit.session import new_output_dir
from alignkit.sources.tables import Inputs


def _combined(spark: SparkSession, data_dir: str, countries=None) -> DataFrame:
    return combine.combined_data(Inputs(spark, data_dir), countries)


def _site_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine.site_facts(Inputs(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine.clean_values(Inputs(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return summaries.country_summary(combine.combined_data(inputs), inputs.import_history,
                                     **filters)


# Ingestion views --------------------------------------------------------------

def adorn_indicator_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources side by side per facility, indicator and fiscal year."""
    return adorn.adorn_indicator_data(_clean(spark, data_dir))


def values_by_disaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side-by-side view kept per disaggregate."""
    inputs = Inputs(spark, data_dir)
    return adorn.values_by_disaggregate(combine.clean_values(inputs), inputs.category_combos)


def flatten_org_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per facility with country, SNU1, SNU2 and SNU3 names and ids."""
    inputs = Inputs(spark, data_dir)
    return hierarchy.flatten_org_hierarchy(inputs.facilities, inputs.org_units)


def org_unit_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every org unit and facility with each of its ancestors and the distance."""
    inputs = Inputs(spark, data_dir)
    return hierarchy.org_unit_ancestors(inputs.org_units, inputs.facilities)


def adorn_emr_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMR use per facility, indicator and fiscal year."""
    inputs = Inputs(spark, data_dir)
    return adorn.emr_presence(inputs.emr_values, inputs.data_elements, inputs.periods)


def clean_site_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribute row per facility."""
    return adorn.clean_site_attributes(Inputs(spark, data_dir).site_attributes)


def latest_import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One import-history row per country, fiscal year and indicator."""
    return adorn.latest_import_history(Inputs(spark, data_dir).import_history)


def adorn_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and weighted concordance at country, SNU1, SNU2 and EMR level."""
    return combine.weights_table(Inputs(spark, data_dir)).select(
        "facility_uid", "indicator", "period", "reported_by", *weights.WEIGHT_COLUMNS)


def weight_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level and group: the weights of 'Both' rows add up to one."""
    return weights.weight_sum_check(combine.weights_table(Inputs(spark, data_dir)))


def country_data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participating country: fact rows, EMR rows and the no-data message."""
    inputs = Inputs(spark, data_dir)
    facts = (combine.site_facts(inputs).groupBy("ou_uid")
             .agg(F.count(F.lit(1)).alias("n_fact_rows")))
    flat = hierarchy.flatten_org_hierarchy(inputs.facilities, inputs.org_units)
    emr = (adorn.emr_presence(inputs.emr_values, inputs.data_elements, inputs.periods)
           .join(flat.select("facility_uid", "ou_uid"), "facility_uid")
           .groupBy("ou_uid").agg(F.count(F.lit(1)).alias("n_emr_rows")))
    out = (inputs.countries.select("ou_uid", "ou_name")
           .join(facts, "ou_uid", "left").join(emr, "ou_uid", "left")
           .select("ou_uid", "ou_name", F.coalesce("n_fact_rows", F.lit(0)).alias("n_fact_rows"),
                   F.coalesce("n_emr_rows", F.lit(0)).alias("n_emr_rows")))
    has_data = (F.col("n_fact_rows") > 0) | (F.col("n_emr_rows") > 0)
    return out.withColumn("has_data", has_data).withColumn(
        "message", F.when(~has_data, F.lit("Sorry, I could not find any data for you!")))


def data_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country's clean data was last updated, and the totals."""
    return integrity.data_last_updated(_clean(spark, data_dir))


def late_reporting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean values updated more than a year after their fiscal year."""
    return integrity.late_reporting_summary(_clean(spark, data_dir))


def value_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of raw values that were revised, first and current revision."""
    return integrity.value_revision_audit(Inputs(spark, data_dir).indicator_values)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw value rows whose references point to nothing, per unknown id."""
    i = Inputs(spark, data_dir)
    return integrity.referential_integrity(i.indicator_values, i.facilities, i.data_elements,
                                           i.category_combos, i.countries)


# Access -----------------------------------------------------------------------

def user_ous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries each user may view."""
    i = Inputs(spark, data_dir)
    return access.user_ous(i.users, i.countries, i.org_units).select("user_id", "ou_uid",
                                                                       "ou_name")


def authorized_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential check over the whole user table."""
    return access.authorized_users(Inputs(spark, data_dir).users)


def authorized_country_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorized users per country, and how many of them via the global unit."""
    i = Inputs(spark, data_dir)
    return access.authorized_country_access(i.users, i.countries, i.org_units)


# Integrity --------------------------------------------------------------------

def _flat_and_attrs(spark: SparkSession, data_dir: str):
    i = Inputs(spark, data_dir)
    return hierarchy.flatten_org_hierarchy(i.facilities, i.org_units), i.site_attributes


def null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities without a ministry id, laid out by hierarchy level."""
    return integrity.null_ids(*_flat_and_attrs(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ministry ids shared by several facilities of a country."""
    return integrity.duplicate_ids(*_flat_and_attrs(spark, data_dir))


def null_ids_table(spark: SparkSession, data_dir: str, ou: str = "Norvanda") -> DataFrame:
    """Display table of the null-id check for one country (or a message)."""
    return integrity.null_ids_table(null_ids(spark, data_dir), ou)


def duplicate_ids_table(spark: SparkSession, data_dir: str, ou: str = "Norvanda") -> DataFrame:
    """Display table of the duplicate-id check for one country (or a message)."""
    return integrity.duplicate_ids_table(duplicate_ids(spark, data_dir), ou)


def integrity_check(spark: SparkSession, data_dir: str, check: str = "integrity_unknown",
                    ou: str = "Norvanda") -> DataFrame:
    """The integrity tab: dispatch on ``check``; an unknown check gives the error
    message (the default shows that fallback)."""
    i = Inputs(spark, data_dir)
    flat = hierarchy.flatten_org_hierarchy(i.facilities, i.org_units)
    return integrity.integrity_check(spark, check, ou, flat, i.table_if_present("site_attributes"))


def integrity_check_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity tab with its check for missing ministry ids."""
    return integrity_check(spark, data_dir, "integrity_nulls")


def integrity_check_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity tab with its check for shared ministry ids."""
    return integrity_check(spark, data_dir, "integrity_duplicates")


def duplicate_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of facilities sharing a ministry id or exact coordinates."""
    return integrity.duplicate_id_clusters(Inputs(spark, data_dir).site_attributes)


def coordinate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows with missing, zero or out-of-range coordinates."""
    return integrity.coordinate_checks(Inputs(spark, data_dir).site_attributes)


# Summaries ----------------------------------------------------------------------

def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country summary of 'Both' rows, fully joined with the import history."""
    return _summary(spark, data_dir)


def country_summary_filtered(spark: SparkSession, data_dir: str, ou: str = "Veluzia",
                             indicators: Sequence[str] | None = ("HTS_TST", "TX_CURR",
                                                                 "TX_PVLS_NUM"),
                             periods: Sequence[int] | None = (2019, 2021, 2026)) -> DataFrame:
    """The country summary for one country and the filter panel's selections; only
    that country's facilities are aggregated."""
    inputs = Inputs(spark, data_dir)
    facts = combine.combined_data(inputs, combine.country_units_named(inputs.org_units, ou))
    return summaries.country_summary(facts, inputs.import_history, ou=ou,
                                     indicators=indicators, periods=periods)


def matching_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provenance: site counts, totals and concordance with the history."""
    inputs = Inputs(spark, data_dir)
    return summaries.matching_summary(combine.combined_data(inputs), inputs.import_history)


def reporting_counts(spark: SparkSession, data_dir: str, ou: str = "Veluzia",
                     periods: Sequence[int] = (2023,)) -> DataFrame:
    """Sites reporting to both sources versus the donor only, one country and year."""
    inputs = Inputs(spark, data_dir)
    facts = combine.combined_data(inputs, combine.country_units_named(inputs.org_units, ou))
    ms = summaries.matching_summary(facts, inputs.import_history, ou=ou, periods=periods)
    return summaries.reporting_counts(ms, ou, periods)


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance table with the mapping status, in display order."""
    return summaries.indicator_table(_summary(spark, data_dir))


def concordance_trend(spark: SparkSession, data_dir: str, ou: str | None = None,
                      indicators: Sequence[str] | None = None) -> DataFrame:
    """Weighted concordance by fiscal year per country and indicator, of all or of the
    selected ones."""
    return summaries.concordance_trend(_summary(spark, data_dir, ou=ou, indicators=indicators))


def trend_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis bounds of the trend chart per country."""
    return summaries.trend_bounds(_summary(spark, data_dir))


def history_fact_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and history, facts only, or history only, per country-indicator-year."""
    return summaries.history_fact_gaps(_summary(spark, data_dir))


def concordance_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of concordance against the previous year with data."""
    return summaries.concordance_yoy_change(_summary(spark, data_dir))


# Sites --------------------------------------------------------------------------

def scatter_points(spark: SparkSession, data_dir: str, periods: Sequence[int] = (2023,),
                   indicators: Sequence[str] | None = None) -> DataFrame:
    """'Both' rows of one year with imperfect unweighted concordance."""
    return sites.scatter_points(_combined(spark, data_dir), periods, indicators)


def quadrant_counts(spark: SparkSession, data_dir: str, periods: Sequence[int] = (2023,),
                    indicators: Sequence[str] | None = None) -> DataFrame:
    """Scatter points per volume/agreement quadrant."""
    return sites.quadrant_counts(scatter_points(spark, data_dir, periods, indicators))


def scatter_labels(spark: SparkSession, data_dir: str, periods: Sequence[int] = (2023,),
                   indicators: Sequence[str] | None = None) -> DataFrame:
    """Hover text and log-scale x of each scatter point."""
    return sites.scatter_labels(scatter_points(spark, data_dir, periods, indicators))


def site_table(spark: SparkSession, data_dir: str, indicators: Sequence[str] | None = None,
               periods: Sequence[int] | None = None) -> DataFrame:
    """Facility rows reported by both sources, with path and difference."""
    return sites.site_table(_site_facts(spark, data_dir), indicators, periods)


def site_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the site table per country: twenty largest differences."""
    return sites.site_top_page(site_table(spark, data_dir), sites.PAGE_SIZE)


def site_top20_filtered(spark: SparkSession, data_dir: str,
                        indicators: Sequence[str] | None = ("HTS_TST", "TX_CURR", "TX_PVLS_NUM"),
                        periods: Sequence[int] | None = (2019, 2021, 2023),
                        page: int | None = None) -> DataFrame:
    """The site table under the filter panel's selections in pages of twenty rows per
    country: one page or all."""
    return sites.site_pages(site_table(spark, data_dir, indicators, periods), page)


def site_search(spark: SparkSession, data_dir: str, q: str = "  HEALTH  centre ") -> DataFrame:
    """Free-text search over the site table."""
    return sites.site_search(site_table(spark, data_dir), q)


def pepfar_only_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor-only facilities in groups where the ministry reported others."""
    return sites.pepfar_only_sites(_combined(spark, data_dir))


def facility_discordance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten facilities with the largest absolute difference per group."""
    return sites.facility_discordance_rank(_site_facts(spark, data_dir))


def persistent_discordant_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities disagreeing in each of their last three 'Both' years."""
    return sites.persistent_discordant_sites(_site_facts(spark, data_dir))


# Dashboard, geography, pivots ---------------------------------------------------------

def dashboard(spark: SparkSession, data_dir: str, indicators: Sequence[str] | None = None,
              periods: Sequence[int] | None = None) -> DataFrame:
    """Measures dashboard per country, indicator and fiscal year, of all or of the
    selected ones."""
    inputs = Inputs(spark, data_dir)
    return dash.dashboard(combine.combined_data(inputs), inputs.import_history, indicators, periods)


def dashboard_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display bands of the dashboard."""
    return dash.dashboard_bands(dashboard(spark, data_dir))


def concordance_by_snu1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted concordance of 'Both' sites per province, indicator and year."""
    return geo.concordance_by_snu1(_combined(spark, data_dir))


def concordance_by_snu2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted concordance of 'Both' sites per district, indicator and year."""
    return geo.concordance_by_snu2(_combined(spark, data_dir))


def concordance_by_emr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted concordance per country, indicator and year, split by EMR use."""
    return geo.concordance_by_emr(_combined(spark, data_dir))


def concordance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """District, province, country and all-country concordance in one result."""
    return geo.concordance_rollup(_site_facts(spark, data_dir))


def moh_coverage_by_snu2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of donor-reporting facilities of a district the ministry reports too."""
    return geo.moh_coverage_by_snu2(_site_facts(spark, data_dir))


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default pivot: (country, indicator) x fiscal years 2018-2026 of concordance sums."""
    return pivot.pivot_sum(_combined(spark, data_dir))


def pivot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivot in long form with row, column and grand totals per country."""
    return pivot.pivot_totals(_combined(spark, data_dir))


def pivot_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cells as fractions of the country total, their row and their column."""
    return pivot.pivot_fractions(pivot_totals(spark, data_dir))


def pivot_by_choice(spark: SparkSession, data_dir: str, rows: Sequence[str] = ("ou", "snu1"),
                    columns: Sequence[str] = ("emr_present",), measure: str = "absolute_difference",
                    aggregator: str = "Median") -> DataFrame:
    """The pivot with the user's own fields, measure and aggregator, and all totals."""
    return pivot.pivot_with_totals(_combined(spark, data_dir), rows, columns, measure, aggregator)


def pivot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean, exact median, variance, deviation, min and max per pivot cell."""
    return pivot.pivot_stats(_combined(spark, data_dir))


# Revisions and outliers ---------------------------------------------------------------

def restated_results(spark: SparkSession, data_dir: str,
                     released: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Country figures as released at an earlier time against those of today."""
    inputs = Inputs(spark, data_dir)
    older, _ = changes.split_at(inputs.indicator_values, released)
    old = combine.combined_data(inputs.with_table("indicator_values", older))
    return revisions.restated_results(old, combine.combined_data(inputs))


def concordance_without_outliers(spark: SparkSession, data_dir: str, factor: float = 100.0) -> DataFrame:
    """Weighted concordance with and without sites whose values are implausibly high
    against their own history; those values are written for follow-up."""
    inputs = Inputs(spark, data_dir)
    path = new_output_dir(spark, "suspect-values")
    suspects = revisions.suspect_values(combine.clean_values(inputs), factor)
    suspects.write.parquet(path)
    written = spark.read.schema(suspects.schema).parquet(path)
    return revisions.concordance_without(combine.site_facts(inputs), written)


# Approximate and learned -------------------------------------------------------------

def approx_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct facilities per country, indicator, year and provenance."""
    return approx.approx_site_counts(_site_facts(spark, data_dir))


def approx_concordance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles 1, 5 and 9 of facility similarity per indicator and year."""
    return approx.approx_concordance_quantiles(_site_facts(spark, data_dir))


def moh_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ministry values for donor-only rows (ratio model)."""
    return imputation.moh_value_imputation(_site_facts(spark, data_dir))


def emr_concordance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance of EMR sites against non-EMR sites per country, indicator, year."""
    return geo.emr_concordance_gap(_combined(spark, data_dir))


def concordance_by_disaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted concordance per country, indicator, year and disaggregate."""
    inputs = Inputs(spark, data_dir)
    by_coc = adorn.values_by_disaggregate(combine.clean_values(inputs), inputs.category_combos)
    flat = hierarchy.flatten_org_hierarchy(inputs.facilities, inputs.org_units)
    return geo.concordance_by_disaggregate(by_coc, flat)
