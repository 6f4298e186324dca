"""Ingestion of raw reported values: current revision, validation, quarantine.

A raw value is identified by its natural key (facility, data element, disaggregate,
fiscal year).  A key may carry several revisions; the current one has the latest
``last_updated`` and, among equal times, the greatest value (a missing value ranks
lowest).  The current row is then validated against the facility list and the data
elements; a key whose current row fails is quarantined with the first failing
reason, even when an earlier revision was valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.sources.dims import FIRST_FISCAL_YEAR, current_year

VALUE_KEY = ["facility_uid", "de_uid", "coc_uid", "period"]
REPORTING_SOURCES = ["MOH", "PEPFAR"]

CLEAN_COLUMNS = ["facility_uid", "de_uid", "coc_uid", "period", "indicator", "source",
                 "value", "last_updated", "ou_uid"]
QUARANTINE_COLUMNS = ["facility_uid", "de_uid", "coc_uid", "period", "value",
                      "last_updated", "ou_uid", "reason"]


def current_revisions(values: DataFrame) -> DataFrame:
    """One row per natural key: the current revision of the key.

    ``max`` over a struct orders by ``last_updated`` first, then by ``value`` with a
    missing value lowest.  The aggregate is combined map-side before the shuffle, so
    a key with very many revisions or copies never lands whole on one task, and
    exact repeats cost nothing.
    """
    latest = F.max(F.struct("last_updated", "value", "ou_uid")).alias("cur")
    return (values.groupBy(*VALUE_KEY).agg(latest)
            .select(*VALUE_KEY, "cur.value", "cur.last_updated", "cur.ou_uid"))


def element_lookup(data_elements: DataFrame) -> DataFrame:
    """Data elements usable as reported values: one row per ``de_uid``."""
    return (data_elements
            .filter(F.col("indicator").isNotNull() & F.col("source").isin(REPORTING_SOURCES))
            .select("de_uid", "indicator", "source"))


def with_validation(current: DataFrame, facilities: DataFrame, data_elements: DataFrame,
                    as_of: dt.date | None = None) -> DataFrame:
    """Add ``indicator``, ``source`` and ``reason`` (NULL when the row is valid)."""
    last_year = current_year(as_of)
    # Facility ids are unique in the facility table.
    known_facilities = facilities.select("facility_uid", F.lit(True).alias("_known_facility"))
    # data_elements is a fixed-size dimension (a few dozen rows): broadcast it.
    elements = F.broadcast(element_lookup(data_elements))
    joined = (current.join(known_facilities, "facility_uid", "left")
              .join(elements, "de_uid", "left"))
    reason = (F.when(F.col("_known_facility").isNull(), "unknown_facility")
              .when(F.col("indicator").isNull(), "unknown_element")
              .when(~F.col("period").between(FIRST_FISCAL_YEAR, last_year), "bad_period")
              .when(F.col("value").isNull(), "null_value")
              .when(F.col("value") < 0, "negative_value"))
    return joined.withColumn("reason", reason).drop("_known_facility")


def current_with_status(values: DataFrame, facilities: DataFrame, data_elements: DataFrame,
                        as_of: dt.date | None = None) -> DataFrame:
    """Current row of every key with its validation outcome.  ``values`` must hold all
    revisions of a key: revisions may name different countries, so a selection of
    countries goes by the facility (``combine.values_of_countries``)."""
    return with_validation(current_revisions(values), facilities, data_elements, as_of)


def clean_values(values: DataFrame, facilities: DataFrame, data_elements: DataFrame,
                 as_of: dt.date | None = None) -> DataFrame:
    """The clean value table: current, valid rows only."""
    status = current_with_status(values, facilities, data_elements, as_of)
    return status.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_values(values: DataFrame, facilities: DataFrame, data_elements: DataFrame,
                       as_of: dt.date | None = None) -> DataFrame:
    """Keys whose current row fails validation, with the first failing reason."""
    status = current_with_status(values, facilities, data_elements, as_of)
    return status.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def status_table(values: DataFrame, facilities: DataFrame, data_elements: DataFrame,
                 as_of: dt.date | None = None) -> DataFrame:
    """Clean and quarantined rows in one frame with ``status`` 'clean'/'quarantine'.

    Writing this frame partitioned by ``status`` produces both tables in one pass
    over the raw values.
    """
    status = current_with_status(values, facilities, data_elements, as_of)
    return status.select(
        *VALUE_KEY, "indicator", "source", "value", "last_updated", "ou_uid", "reason",
        F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("status"))
