"""The per-facility fact table: hierarchy, both sources, provenance, weights, EMR use
and site attributes, one row per (facility, indicator, fiscal year).

Plan shape: the raw values are aggregated twice (current revision per key, then the
two sources per facility-year), both combined map-side.  Everything else is joined
onto that stream: the hierarchy and the attributes (facility-sized; broadcast only
when the size check of adaptive execution allows, else sort-merge), the EMR flags
(aggregated on the same key as the facts, so the facts are not shuffled again), and
the group totals of the weights (bounded, broadcast).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit import schemas
from alignkit.functions.columns import in_list
from alignkit.operators import adorn, hierarchy, ingest, weights
from alignkit.sources.tables import Inputs

COMBINED_COLUMNS = schemas.column_names(schemas.COMBINED)
# What a view gets that needs neither weights nor EMR flags nor site attributes.
SITE_FACT_COLUMNS = ["ou", "ou_uid", "snu1", "snu1_uid", "snu2", "snu2_uid", "snu3", "snu3_uid",
                     "facility", "facility_uid", "indicator", "period", "moh", "pepfar",
                     "reported_by", "absolute_difference"]


Countries = Sequence[str] | DataFrame | None


def country_units_named(org_units: DataFrame, name: str) -> DataFrame:
    """Uids (column ``ou_uid``) of the country-level org units called ``name``."""
    return (org_units.filter((F.col("level") == 3) & (F.col("name") == F.lit(name)))
            .select(F.col("uid").alias("ou_uid")))


def hierarchy_rows(inputs: Inputs, countries: Countries = None) -> DataFrame:
    """Flattened hierarchy, optionally of some countries only: a list of uids, or a
    frame with an ``ou_uid`` column (bounded: country-level org units)."""
    flat = hierarchy.flatten_org_hierarchy(inputs.facilities, inputs.org_units)
    if countries is None:
        return flat
    if isinstance(countries, DataFrame):
        return flat.join(F.broadcast(countries.select("ou_uid").distinct()), "ou_uid",
                         "left_semi")
    return flat.filter(in_list("ou_uid", countries))


def values_of_countries(values: DataFrame, flat: DataFrame) -> DataFrame:
    """Raw or clean value rows of the facilities in ``flat``: a country's facts are
    those of its facilities in the hierarchy, whatever country a row names."""
    return values.join(flat.select("facility_uid"), "facility_uid", "left_semi")


def clean_values(inputs: Inputs, countries: Countries = None,
                 as_of: dt.date | None = None) -> DataFrame:
    """Clean value table, optionally restricted to the facilities of ``countries``
    before any aggregation."""
    values = inputs.indicator_values
    if countries is not None:
        values = values_of_countries(values, hierarchy_rows(inputs, countries))
    return ingest.clean_values(values, inputs.facilities, inputs.data_elements, as_of)


def weighted_rows(facts: DataFrame, sites: DataFrame, emr: DataFrame) -> DataFrame:
    """Facts with the facility's site columns and EMR flag, then the weights of
    every level.  ``sites`` is one row per facility (hierarchy, maybe attributes)."""
    rows = (facts.drop("ou_uid")
            .join(sites, "facility_uid", "inner")
            .join(emr, adorn.FACT_KEY, "left"))
    return weights.add_weights(rows)


def facility_sites(flat: DataFrame, attributes: DataFrame) -> DataFrame:
    """Hierarchy and attributes of every facility: both are facility-sized, so they
    are joined to each other first and the facts are joined once."""
    return flat.join(attributes, "facility_uid", "left")


def combine(rows: DataFrame, columns: Sequence[str] = COMBINED_COLUMNS) -> DataFrame:
    both_present = F.col("moh").isNotNull() & F.col("pepfar").isNotNull()
    return (rows
            .withColumn("absolute_difference",
                        F.when(both_present, F.abs(F.col("pepfar") - F.col("moh"))))
            .select(*columns))


def site_facts(inputs: Inputs) -> DataFrame:
    """The fact table without weights, EMR flags and site attributes: Spark can't leave
    out their joins by itself, so views that don't show them start from here."""
    facts = adorn.adorn_indicator_data(clean_values(inputs))
    return combine(facts.drop("ou_uid").join(hierarchy_rows(inputs), "facility_uid"),
                   SITE_FACT_COLUMNS)


def combined_data(inputs: Inputs, countries: Countries = None,
                  as_of: dt.date | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Build the fact table (lazy).

    ``countries``: country uids (a list, or a frame with ``ou_uid``), ``None`` for
    all.  The values are restricted to the countries' facilities before the first
    aggregation, and a country's rows do not depend on the other countries chosen,
    because every weight group lies inside one country.  ``clean`` replaces the
    clean value table (for example a written one) when given.
    """
    flat = hierarchy_rows(inputs, countries)
    if clean is None:
        clean = clean_values(inputs, countries, as_of)
    elif countries is not None:
        clean = values_of_countries(clean, flat)
    facts = adorn.adorn_indicator_data(clean)
    emr = adorn.emr_presence(inputs.emr_values, inputs.data_elements, inputs.periods)
    attrs = adorn.clean_site_attributes(inputs.site_attributes)
    return combine(weighted_rows(facts, facility_sites(flat, attrs), emr))


def weights_table(inputs: Inputs, countries: Sequence[str] | None = None) -> DataFrame:
    """Per-row weights and concordance of every level (no attributes)."""
    clean = clean_values(inputs, countries)
    facts = adorn.adorn_indicator_data(clean)
    flat = hierarchy_rows(inputs, countries)
    emr = adorn.emr_presence(inputs.emr_values, inputs.data_elements, inputs.periods)
    return weighted_rows(facts, flat, emr)

