"""Incremental maintenance of the written tables.

* ``upsert_indicator_values``: merge newer raw values into the clean value table.
* ``refresh_combined_incremental``: recompute only the fact-table groups touched by
  newer raw values and replace them.

Both keep their table as a ``ChangeLog``: a merge appends the new current rows of
the batch's keys (valid or not), a refresh appends the recomputed groups, and the
current table is resolved from the log.  Every step is recorded by a commit, so a
rerun after a stop resumes after the last committed step and never repeats keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit import schemas
from alignkit.functions.columns import micros
from alignkit.operators import combine, hierarchy, ingest
from alignkit.plans.changelog import ChangeLog
from alignkit.session import new_output_dir
from alignkit.sources.tables import Inputs

# Rows of the value log: the current row of a key in one batch, with its outcome.
VALUE_LOG = (
    "facility_uid string, de_uid string, coc_uid string, period int, indicator string, "
    "source string, value double, last_updated timestamp, ou_uid string, reason string")
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

REFRESH_COLUMNS = ["ou", "ou_uid", "facility_uid", "indicator", "period", "moh", "pepfar",
                   "reported_by", "ou_weighting", "ou_concordance", "snu1_concordance",
                   "snu2_concordance", "emr_concordance", "absolute_difference"]
FACT_LOG = (
    "ou string, ou_uid string, facility_uid string, indicator string, period int, moh double, "
    "pepfar double, reported_by string, ou_weighting double, ou_concordance double, "
    "snu1_concordance double, snu2_concordance double, emr_concordance double, "
    "absolute_difference double, group_ou_uid string, group_indicator string, group_period int")


def value_log(spark: SparkSession, root: str) -> ChangeLog:
    """Change log of the clean value table, partitioned by fiscal year inside each
    batch: resolving the rows of some groups reads only their years."""
    return ChangeLog(spark, root, VALUE_LOG, partition_by=("period",))


def _cutoff_micros(cutoff: dt.datetime) -> int:
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    return int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond


def split_at(values: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows updated before ``cutoff`` and rows updated at or after it."""
    t = F.lit(_cutoff_micros(cutoff))
    return (values.filter(micros("last_updated") < t), values.filter(micros("last_updated") >= t))


# Clean value table ---------------------------------------------------------------

def value_log_entries(values: DataFrame, inputs: Inputs, as_of=None) -> DataFrame:
    """Current row of every key of ``values`` with its validation outcome: one row per key,
    even if the facility or element tables repeat an id."""
    elements = (ingest.element_lookup(inputs.data_elements).groupBy("de_uid")
                .agg(F.max(F.struct("indicator", "source")).alias("e")).select("de_uid", "e.*"))
    return ingest.current_with_status(values, inputs.facilities.select("facility_uid").distinct(), elements,
                                      as_of=as_of).select(*schemas.column_names(VALUE_LOG))


def latest_values(entries: DataFrame) -> DataFrame:
    """Per key the latest logged row, valid or not.

    Later revisions always have a later ``last_updated``; the struct order is the
    same as the one that picks the current revision of raw rows.
    """
    cols = [c for c in schemas.column_names(VALUE_LOG) if c not in ingest.VALUE_KEY]
    latest = F.max(F.struct("last_updated", "value", *[c for c in cols
                                                        if c not in ("last_updated", "value")]))
    return (entries.groupBy(*ingest.VALUE_KEY).agg(latest.alias("r"))
            .select(*ingest.VALUE_KEY, *[F.col(f"r.{c}").alias(c) for c in cols]))


def valid_values(entries: DataFrame) -> DataFrame:
    return (latest_values(entries).filter(F.col("reason").isNull())
            .select(*ingest.CLEAN_COLUMNS))


def resolve_values(log: ChangeLog) -> DataFrame:
    """The clean value table: per key the latest logged row, kept if it is valid.

    A batch has one row per key, so a log of one batch is read as it is, without a shuffle.
    """
    if log.commits_in_use().count() == 1:
        return log.entries().filter(F.col("reason").isNull()).select(*ingest.CLEAN_COLUMNS)
    return valid_values(log.entries())


def resolve_values_of(log: ChangeLog, inputs: Inputs, groups: DataFrame) -> DataFrame:
    """Clean rows whose facility's fact group is in ``groups`` (see ``rows_of_groups``)."""
    years = [r["period"] for r in groups.select("period").distinct().collect()]  # a few
    entries = log.entries().filter(F.col("period").isin(years))
    return valid_values(rows_of_groups(entries, inputs, groups))


def merge_values(log: ChangeLog, batch: DataFrame, inputs: Inputs, batch_id: str) -> bool:
    """Merge a batch of raw rows: insert, replace or (invalid current row) delete."""
    return log.append(value_log_entries(batch, inputs), batch_id)


def upsert_indicator_values(spark: SparkSession, data_dir: str,
                            cutoff: dt.datetime = DEFAULT_CUTOFF,
                            log_dir: str | None = None) -> DataFrame:
    """Build the clean table from rows before ``cutoff``, then merge the rows from
    ``cutoff`` on as one batch (twice: the second merge is a no-op)."""
    inputs = Inputs(spark, data_dir)
    log = value_log(spark, log_dir or new_output_dir(spark, "clean-values"))
    older, newer = split_at(inputs.indicator_values, cutoff)
    log.append(value_log_entries(older, inputs), "base", kind="snapshot")
    batch_id = f"raw-from-{cutoff.isoformat()}"
    merge_values(log, newer, inputs, batch_id)
    merge_values(log, newer, inputs, batch_id)
    return resolve_values(log)


def compact_values(log: ChangeLog, batch_id: str) -> bool:
    """Write the resolved log (all keys, valid or not) as a snapshot batch."""
    return log.append(latest_values(log.entries()), batch_id, kind="snapshot")


# Fact table ---------------------------------------------------------------------

GROUP = ["ou_uid", "indicator", "period"]


def _fact_entries(facts: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Fact rows tagged with their group, plus one marker row per replaced group
    (``facility_uid`` NULL) so that a group replaced by nothing disappears."""
    rows = facts.select(*REFRESH_COLUMNS).select(
        "*", *[F.col(g).alias(f"group_{g}") for g in GROUP])
    if groups is None:
        return rows
    markers = groups.select(*[F.col(g).alias(f"group_{g}") for g in GROUP])
    for c in REFRESH_COLUMNS:
        markers = markers.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    return rows.unionByName(markers)


def resolve_facts(log: ChangeLog) -> DataFrame:
    """Per group, the rows of the latest batch that wrote the group.

    The latest batch per group is an aggregation bounded by the number of groups
    (countries x indicators x years) and is broadcast back.
    """
    entries = log.entries()
    keys = [f"group_{g}" for g in GROUP]
    latest = entries.groupBy(*keys).agg(F.max("seq").alias("seq"))
    return (entries.join(F.broadcast(latest), keys + ["seq"])
            .filter(F.col("facility_uid").isNotNull())
            .select(*REFRESH_COLUMNS))


def facility_countries(inputs: Inputs) -> DataFrame:
    """facility_uid -> country uid of the facility in the hierarchy."""
    return (hierarchy.flatten_org_hierarchy(inputs.facilities, inputs.org_units)
            .select("facility_uid", F.col("ou_uid").alias("_fact_ou_uid")))


def touched_groups(batch: DataFrame, inputs: Inputs) -> DataFrame:
    """(ou_uid, indicator, period) groups of the fact table a batch of raw rows can
    change: by the country on the row and by the facility's country in the
    hierarchy (the fact table's own key); only rows of reported indicators count."""
    elements = F.broadcast(inputs.data_elements.filter(F.col("indicator").isNotNull())
                           .select("de_uid", "indicator"))
    rows = batch.join(elements, "de_uid").select("facility_uid", *GROUP)
    by_row = rows.select(*GROUP)
    by_facility = (rows.join(facility_countries(inputs), "facility_uid")
                   .select(F.col("_fact_ou_uid").alias("ou_uid"), "indicator", "period"))
    return by_row.unionByName(by_facility).distinct()


def rows_of_groups(rows: DataFrame, inputs: Inputs, groups: DataFrame) -> DataFrame:
    """Rows (raw values or logged values) whose facility's fact group is in ``groups``.

    All revisions of a key share facility, element and year, so whole keys are
    kept.  The groups are bounded by countries x indicators x years.
    """
    with_indicator = rows
    if "indicator" not in rows.columns:
        elements = F.broadcast(inputs.data_elements.filter(F.col("indicator").isNotNull())
                               .select("de_uid", "indicator"))
        with_indicator = rows.join(elements, "de_uid")
    g = groups.select(F.col("ou_uid").alias("_fact_ou_uid"), "indicator", "period")
    kept = (with_indicator.join(facility_countries(inputs), "facility_uid")
            .join(F.broadcast(g), ["_fact_ou_uid", "indicator", "period"], "left_semi"))
    return kept.select(*rows.columns)


def refresh_groups(log: ChangeLog, values: ChangeLog, inputs: Inputs, batch: DataFrame,
                   batch_id: str) -> bool:
    """Merge ``batch`` into the clean values, then recompute every (country, indicator,
    year) group that it touches and append it; weights are group-wide, so whole groups
    are rebuilt.  Only the touched years of the clean values are read."""
    merge_values(values, batch, inputs, batch_id)
    if log.is_committed(batch_id):
        return False
    groups = touched_groups(batch, inputs)
    facts = combine.combined_data(inputs, clean=resolve_values_of(values, inputs, groups))
    return log.append(_fact_entries(facts, groups), batch_id)


def refresh_combined_incremental(spark: SparkSession, data_dir: str,
                                 cutoff: dt.datetime = DEFAULT_CUTOFF,
                                 log_dir: str | None = None) -> DataFrame:
    """Fact table from rows before ``cutoff``, then the groups touched by the rows
    from ``cutoff`` on are recomputed and replaced (the step is committed, so a
    rerun resumes or is a no-op)."""
    inputs = Inputs(spark, data_dir)
    log_dir = log_dir or new_output_dir(spark, "facts")
    log, values = ChangeLog(spark, log_dir, FACT_LOG), value_log(spark, f"{log_dir}/values")
    older, newer = split_at(inputs.indicator_values, cutoff)
    if not values.is_committed("base"):
        values.append(value_log_entries(older, inputs), "base", kind="snapshot")
    if not log.is_committed("base"):
        base = combine.combined_data(inputs, clean=resolve_values(values))
        log.append(_fact_entries(base, None), "base", kind="snapshot")
    batch_id = f"refresh-from-{cutoff.isoformat()}"
    refresh_groups(log, values, inputs, newer, batch_id)
    return resolve_facts(log)
