"""Data-integrity checks: missing and shared ministry ids, likely duplicate sites,
bad coordinates, dangling references, revision history and late reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.functions.components import connected_components
from alignkit.functions.columns import is_late, slash_path
from alignkit.functions.geography import coordinate_problem
from alignkit.operators.adorn import clean_site_attributes

NULLS_MESSAGE = "Congratulations! You do not have any nulls."
DUPLICATES_MESSAGE = "Congratulations! You do not have any duplicates."
CHECK_FAILED_MESSAGE = ("Uh oh! Something has gone wrong and the integrity check data could "
                        "not be retrieved.")


def null_ids(flat: DataFrame, attributes: DataFrame) -> DataFrame:
    """Facilities with no ministry id (NULL id or no attribute row), by level."""
    attrs = clean_site_attributes(attributes).select("facility_uid", "moh_id")
    rows = flat.join(attrs, "facility_uid", "left").filter(F.col("moh_id").isNull())
    no_snu3 = F.col("snu3").isNull()
    return rows.select(
        "facility_uid", F.col("ou").alias("level3"), F.col("snu1").alias("level4"),
        F.col("snu2").alias("level5"),
        F.when(no_snu3, F.col("facility")).otherwise(F.col("snu3")).alias("level6"),
        F.when(no_snu3, F.lit(None).cast("string")).otherwise(F.col("facility")).alias("level7"),
        F.when(no_snu3, F.lit(6)).otherwise(F.lit(7)).alias("facility_level"),
        F.lit("MOH_ID").alias("data_element"), F.lit("default").alias("disagg"),
        F.lit(None).cast("string").alias("value"))


def duplicate_ids(flat: DataFrame, attributes: DataFrame) -> DataFrame:
    """Ministry ids shared by more than one facility of a country, one row per facility.

    Group sizes are computed by an aggregation and joined back, so a very common id
    never gathers its facilities on one task.
    """
    attrs = clean_site_attributes(attributes).filter(F.col("moh_id").isNotNull())
    rows = flat.select("facility_uid", "facility", "ou").join(
        attrs.select("facility_uid", "moh_id"), "facility_uid")
    sizes = (rows.groupBy("ou", "moh_id").agg(F.count_distinct("facility_uid").alias("n_sites"))
             .filter(F.col("n_sites") > 1))
    return (rows.join(sizes, ["ou", "moh_id"])
            .select(F.col("ou").alias("country_name"), "moh_id", "facility_uid", "facility",
                    "n_sites", F.lit(None).cast("string").alias("note")))


def message_frame(spark, message: str) -> DataFrame:
    return spark.createDataFrame([(message,)], "message string")


def null_ids_table(nulls: DataFrame, ou: str) -> DataFrame:
    """One country's null-id rows with a path, or a one-row message when none.

    Choosing between the two schemas needs one small action (``isEmpty``).
    """
    rows = nulls.filter(F.col("level3") == F.lit(ou))
    path6 = slash_path("level3", "level4", "level5", "level6")
    path7 = slash_path("level3", "level4", "level5", "level6", "level7")
    table = rows.select("facility_uid",
                        F.when(F.col("facility_level") == 6, path6).otherwise(path7).alias("facility"),
                        "data_element", "disagg", "value")
    if table.isEmpty():
        return message_frame(nulls.sparkSession, NULLS_MESSAGE)
    return table


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop every column that is NULL in all rows (one aggregate row is fetched)."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep)


def duplicate_ids_table(dups: DataFrame, ou: str) -> DataFrame:
    """One country's duplicate-id rows without the country and without columns that
    are empty throughout, or a one-row message when none."""
    rows = dups.filter(F.col("country_name") == F.lit(ou)).drop("country_name")
    if rows.isEmpty():
        return message_frame(dups.sparkSession, DUPLICATES_MESSAGE)
    return drop_empty_columns(rows)


def integrity_check(spark, check: str, ou: str, flat: DataFrame | None,
                    attributes: DataFrame | None) -> DataFrame:
    """Dispatch on the chosen check; unknown check or missing input -> error message."""
    if flat is not None and attributes is not None:
        if check == "integrity_nulls":
            return null_ids_table(null_ids(flat, attributes), ou)
        if check == "integrity_duplicates":
            return duplicate_ids_table(duplicate_ids(flat, attributes), ou)
    return message_frame(spark, CHECK_FAILED_MESSAGE)


def coordinate_checks(attributes: DataFrame) -> DataFrame:
    """Attribute rows with missing, placeholder (0, 0) or out-of-range coordinates."""
    reason = coordinate_problem(F.col("longitude"), F.col("latitude"))
    return (clean_site_attributes(attributes)
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("facility_uid", "moh_id", "longitude", "latitude", "reason"))


RAW_VALUE_COLUMNS = ["facility_uid", "de_uid", "coc_uid", "period", "value", "last_updated",
                     "ou_uid", "comment"]


def referential_integrity(values: DataFrame, facilities: DataFrame, data_elements: DataFrame,
                          category_combos: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct raw rows whose references point to nothing, counted per unknown id.

    Rows are flagged first (the four dimensions are joined as lookups), so only the
    few dangling rows are deduplicated and counted.
    """
    def known(df: DataFrame, id_col: str, as_col: str, flag: str) -> DataFrame:
        return df.select(F.col(id_col).alias(as_col), F.lit(True).alias(flag))
    flagged = (values
               .join(known(facilities, "facility_uid", "facility_uid", "_f"), "facility_uid", "left")
               .join(F.broadcast(known(data_elements, "de_uid", "de_uid", "_d")), "de_uid", "left")
               .join(F.broadcast(known(category_combos, "coc_uid", "coc_uid", "_c")), "coc_uid",
                     "left")
               .join(F.broadcast(known(countries, "ou_uid", "ou_uid", "_o")), "ou_uid", "left"))
    checks = [("facility_uid", "_f"), ("de_uid", "_d"), ("coc_uid", "_c"), ("ou_uid", "_o")]
    bad = flagged.filter(" OR ".join(f"{flag} IS NULL" for _, flag in checks))
    distinct_rows = bad.dropDuplicates(RAW_VALUE_COLUMNS)
    problems = F.filter(
        F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("unknown_value"),
                           F.col(flag).isNull().alias("bad")) for name, flag in checks]),
        lambda x: x["bad"])
    exploded = distinct_rows.select("period", F.explode(problems).alias("p"))
    return (exploded.groupBy(F.col("p.check_name").alias("check_name"),
                             F.col("p.unknown_value").alias("unknown_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("period").alias("min_period"),
                 F.max("period").alias("max_period")))


def value_revision_audit(values: DataFrame) -> DataFrame:
    """Keys with two or more distinct raw rows: count, first and current revision.

    Distinct rows come from an aggregation on all columns (combined map-side), then
    one aggregation per key keeps the first and last revision by struct order
    (``last_updated``, then ``value`` with a missing value lowest).
    """
    key = ["facility_uid", "de_uid", "coc_uid", "period"]
    distinct_rows = values.select(*RAW_VALUE_COLUMNS).dropDuplicates()
    rev = F.struct("last_updated", "value")
    g = (distinct_rows.groupBy(*key)
         .agg(F.count(F.lit(1)).alias("n_rows"), F.min(rev).alias("_first"),
              F.max(rev).alias("_cur"))
         .filter(F.col("n_rows") >= 2))
    return g.select(*key, "n_rows",
                    F.col("_first.value").alias("first_value"),
                    F.col("_first.last_updated").alias("first_updated"),
                    F.col("_cur.value").alias("current_value"),
                    F.col("_cur.last_updated").alias("current_updated"),
                    F.col("_cur.value").isNull().alias("deleted"),
                    (~F.col("_first.value").eqNullSafe(F.col("_cur.value"))).alias("changed"))


def late_reporting_summary(clean: DataFrame) -> DataFrame:
    """Share of clean values updated more than 365 days after their fiscal year."""
    late = is_late("last_updated", "period")
    return (clean.groupBy("ou_uid", "period", "source")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.count(F.when(late, F.lit(1))).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_values")))


def data_last_updated(clean: DataFrame) -> DataFrame:
    """Per country and for all countries (``ou_uid`` NULL): update times and counts."""
    return (clean.rollup("ou_uid")
            .agg(F.min("last_updated").alias("first_updated"),
                 F.max("last_updated").alias("last_updated"),
                 F.count(F.lit(1)).alias("n_values"),
                 F.count_distinct("facility_uid").alias("n_facilities"))
            .select("ou_uid", "first_updated", "last_updated", "n_values", "n_facilities"))


def duplicate_id_clusters(attributes: DataFrame) -> DataFrame:
    """Clusters of facilities that share a ministry id or exact coordinates.

    Each key (an id, or a coordinate pair other than (0, 0)) links its facilities to the
    smallest of them.  No pairs are ever listed, so a key shared by a huge number of
    facilities costs one link each.
    """
    attrs = clean_site_attributes(attributes)
    id_keys = attrs.filter(F.col("moh_id").isNotNull()).select(
        "facility_uid", F.concat(F.lit("id:"), F.col("moh_id")).alias("key"))
    coords_ok = (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                 & ~((F.col("longitude") == 0) & (F.col("latitude") == 0)))
    coord_keys = attrs.filter(coords_ok).select(
        "facility_uid",
        # "+ 0.0" turns -0.0 into 0.0, so equal coordinates give equal keys.
        F.concat(F.lit("xy:"), (F.col("longitude") + F.lit(0.0)).cast("string"), F.lit(","),
                 (F.col("latitude") + F.lit(0.0)).cast("string")).alias("key"))
    edges = id_keys.unionByName(coord_keys)
    first = edges.groupBy("key").agg(F.min("facility_uid").alias("first"))
    links = edges.join(first, "key").filter("facility_uid != first")
    clusters = connected_components(links, "facility_uid", "first")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (clusters.join(sizes, "component")
            .select(F.col("node").alias("facility_uid"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
