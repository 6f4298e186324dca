"""The tables of each country as users see them: formatted text, in order, in pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alignkit.functions.columns import fixed_decimals_text, slash_path, thousands_text
from alignkit.functions.topk import rank_all
from alignkit.operators import combine, integrity, summaries
from alignkit.sources.tables import Inputs

PAGE_LINES = 20
MISSING = "—"


def _cells(*values: Column | str, missing: str = "") -> Column:
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.array(*[F.coalesce(text, F.lit(missing)) for text in texts]).alias("cells")


def concordance_lines(table: DataFrame) -> DataFrame:
    """The concordance table: whole totals with separators, percentages, a dash for what is missing.  It is
    one page of at most as many lines as there are indicators and years."""
    percent = F.concat(fixed_decimals_text(F.col("concordance") * 100, 2), F.lit("%"))
    order = Window.partitionBy("ou").orderBy(F.asc_nulls_last("ord"), "indicator", "period")
    return table.select("ou", F.lit("concordance").alias("report"), F.lit(1).alias("page"), F.row_number().over(order).alias("line"),
                        _cells("indicator", "period", "mapping", thousands_text("pepfar_total"), thousands_text("moh_total"),
                               "moh_aligned", "ou", percent, missing=MISSING))


def integrity_lines(nulls: DataFrame, duplicates: DataFrame, countries: DataFrame) -> DataFrame:
    """Both integrity tables in pages; a country without rows gets the message instead."""
    path = [f"level{i}" for i in range(3, 8)]
    place = F.when(F.col("facility_level") == 6, slash_path(*path[:-1])).otherwise(slash_path(*path))
    rows = nulls.select(F.col("level3").alias("ou"), F.lit("nulls").alias("report"), "facility_uid",
                        _cells("facility_uid", place, "data_element", "disagg", "value"))
    rows = rows.union(duplicates.select(F.col("country_name").alias("ou"), F.lit("duplicates").alias("report"), "facility_uid",
                                        _cells("moh_id", "facility_uid", "facility", "n_sites")))
    ranked = rank_all(rows.join(countries, "ou", "left_semi"), ["ou", "report"], [F.asc("facility_uid")], "line")
    lines = ranked.select("ou", "report", (F.floor((F.col("line") - 1) / PAGE_LINES) + 1).cast("int").alias("page"), "line", "cells")
    messages = F.explode(F.create_map(F.lit("nulls"), F.lit(integrity.NULLS_MESSAGE), F.lit("duplicates"),
                                      F.lit(integrity.DUPLICATES_MESSAGE))).alias("report", "message")
    empty = countries.select("ou", messages).join(lines.select("ou", "report").distinct(), ["ou", "report"], "left_anti")
    return lines.union(empty.select("ou", "report", F.lit(1), F.lit(1), F.array("message")))


def shown_country_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the three tables of every participating country."""
    i = Inputs(spark, data_dir)
    countries = i.countries.select(F.col("ou_name").alias("ou")).distinct()
    table = summaries.indicator_table(summaries.country_summary(combine.combined_data(i), i.import_history))
    flat = combine.hierarchy_rows(i)
    return concordance_lines(table.join(countries, "ou", "left_semi")).union(integrity_lines(
        integrity.null_ids(flat, i.site_attributes), integrity.duplicate_ids(flat, i.site_attributes), countries))
