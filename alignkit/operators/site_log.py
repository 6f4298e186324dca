"""The log of facilities' attributes: spans in which a site stayed the same, and ministry data that
stopped when its ministry id changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alignkit.functions.geography import coordinate_problem, distance_km

ATTRIBUTES = ["moh_id", "longitude", "latitude"]
SPAN_COLUMNS = ["facility_uid", "valid_from", "valid_to", *ATTRIBUTES, "renumbered", "moved_km"]


def spans(changes: DataFrame) -> DataFrame:
    """One row per span of time in which a facility's id and location stayed the same, with the
    attributes of the span before (``before``, NULL for the first).  Rows of one facility and
    instant are copies; a site's log is short, so its rows are compared in one task."""
    rows = changes.dropDuplicates(["facility_uid", "changed_at"])
    log = Window.partitionBy("facility_uid").orderBy("changed_at")
    own = F.struct(*ATTRIBUTES)
    rows = rows.withColumn("own", own).withColumn("before", F.lag("own").over(log))
    return (rows.filter(F.col("before").isNull() | (F.col("own") != F.col("before")))
            .withColumn("valid_to", F.lead("changed_at").over(log)).drop("own").withColumnRenamed("changed_at", "valid_from"))


def renumbered() -> Column:
    return F.col("before").isNotNull() & ~F.col("moh_id").eqNullSafe(F.col("before.moh_id"))


def site_history(changes: DataFrame) -> DataFrame:
    """Every span with what changed at its start: the ministry id, and how far the site moved."""
    lon, lat = F.col("longitude"), F.col("latitude")
    old_lon, old_lat = F.col("before.longitude"), F.col("before.latitude")
    known = coordinate_problem(lon, lat).isNull() & coordinate_problem(old_lon, old_lat).isNull()
    moved = F.when(F.col("before").isNotNull() & known, distance_km(old_lon, old_lat, lon, lat))
    return spans(changes).withColumn("renumbered", renumbered()).withColumn("moved_km", moved).select(*SPAN_COLUMNS)


def renumberings(changes: DataFrame) -> DataFrame:
    """Per facility and fiscal year (UTC, from October): the ministry id before its first change and
    after its last, where the two differ and there was one before."""
    fiscal_year = F.year(F.add_months(F.timestamp_seconds(F.unix_seconds("valid_from")).cast("date"), 3))
    rows = spans(changes).filter(renumbered())
    return (rows.groupBy("facility_uid", fiscal_year.alias("fiscal_year"))
            .agg(F.min(F.struct("valid_from", "before.moh_id")).alias("_first"), F.max(F.struct("valid_from", "moh_id")).alias("_last"))
            .select("facility_uid", "fiscal_year", F.col("_first.moh_id").alias("old_moh_id"), F.col("_last.moh_id").alias("new_moh_id"))
            .filter(F.col("old_moh_id").isNotNull() & ~F.col("old_moh_id").eqNullSafe(F.col("new_moh_id"))))


def lost_after_renumbering(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Sites and indicators that both sources reported in the last year with data before the ministry
    id changed, and only the donor program in the first year with data from then on."""
    rows = renumberings(changes).join(facts, "facility_uid")
    fact = F.struct("period", "reported_by", "moh", "pepfar", "ou", "facility")
    earlier = F.col("period") < F.col("fiscal_year")
    around = rows.groupBy("facility_uid", "fiscal_year", "old_moh_id", "new_moh_id", "indicator").agg(
        F.max(F.when(earlier, fact)).alias("last"), F.min(F.when(~earlier, fact)).alias("next"))
    return (around.filter((F.col("last.reported_by") == "Both") & (F.col("next.reported_by") == "PEPFAR"))
            .select("facility_uid", "fiscal_year", "indicator", "last.ou", "last.facility", "old_moh_id", "new_moh_id",
                    F.col("last.period").alias("last_period"), F.col("next.period").alias("next_period"),
                    F.col("last.moh").alias("last_moh"), F.col("next.pepfar").alias("next_pepfar")))
