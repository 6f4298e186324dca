"""Downloads round-trip exactly, display tables fall back to messages, and
selection rules of the views hold on edge parameters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from alignkit.operators import export, integrity, sites, summaries
from alignkit.plans import export as export_jobs
from alignkit.plans import views
from compare import assert_same_rows


def test_empty_export_writes_no_data_file(spark, scratch_dir):
    empty = spark.createDataFrame([], "ou string, facility_uid string, indicator string, "
                                      "period int, moh double, pepfar double, "
                                      "reported_by string, facility_hierarchy string, "
                                      "difference double")
    assert export_jobs.write_raw_export(empty, scratch_dir).count() == 0
    assert os.path.isfile(os.path.join(scratch_dir, "no_data.txt"))
    assert export_jobs.read_raw_export(spark, scratch_dir).collect() == []


def test_download_filters_and_pivot_files(spark, sf0001, scratch_dir):
    chosen = export_jobs.export_rows(spark, sf0001, ["TX_CURR"], [2020, 2021]).collect()
    assert chosen and {(r.indicator, r.period) for r in chosen} <= {("TX_CURR", 2020), ("TX_CURR", 2021)}
    files = export_jobs.write_pivot_export(views.pivot_totals(spark, sf0001), scratch_dir).collect()
    assert files
    for f in files:
        with open(os.path.join(scratch_dir, f.file_name), encoding="utf-8") as lines:
            text = lines.read().splitlines()
        assert len(text) == f.n_lines and text[0].startswith("indicator,2018") and text[-1].startswith("Totals")


def test_integrity_tab_with_and_without_its_tables(spark, sf001, scratch_dir):
    for name in os.listdir(sf001):
        if name != "site_attributes.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(scratch_dir, name))
    message = [(integrity.CHECK_FAILED_MESSAGE,)]
    assert [tuple(r) for r in views.integrity_check_null_ids(spark, scratch_dir).collect()] == message
    assert [tuple(r) for r in views.integrity_check(spark, sf001, "other").collect()] == message
    assert views.integrity_check_null_ids(spark, sf001).columns[:2] == ["facility_uid", "facility"]
    assert views.integrity_check_duplicate_ids(spark, sf001).count() > 0


def test_later_pages_continue_the_first(spark):
    rows = [("A", f"F{i:02d}", "A/x", "TX_CURR", 2020, 1.0, 2.0, float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "ou string, facility_uid string, facility_path string, indicator string, "
                                     "period int, moh double, pepfar double, difference double")
    third = sites.site_pages(df, 3).orderBy("rank").collect()
    assert [(r.page, r.rank, r.difference) for r in third] == [(3, 41 + i, 9.0 - i) for i in range(10)]
    every = sites.site_pages(df.union(df.withColumn("ou", F.lit("B")))).collect()
    assert sorted((r.ou, r.rank) for r in every) == [(ou, i) for ou in "AB" for i in range(1, 51)]


def test_global_users_see_countries_outside_the_org_unit_tree(spark):
    from alignkit.operators import access
    users = spark.createDataFrame([(1, ["root"]), (2, ["c1"])], "user_id long, user_orgunits array<string>")
    countries = spark.createDataFrame([("c1", "One"), ("c2", "Two")], "ou_uid string, ou_name string")
    units = spark.createDataFrame([("root", "World", None, 1), ("c1", "One", "root", 3)],
                                  "uid string, name string, parent_uid string, level int")
    got = {(r.user_id, r.ou_uid) for r in access.user_ous(users, countries, units).collect()}
    assert got == {(1, "c1"), (1, "c2"), (2, "c1")}


def test_integrity_tables_messages_and_dropped_columns(spark):
    nulls = spark.createDataFrame(
        [("F1", "A", "P", "D", "Fac", None, 6, "MOH_ID", "default", None),
         ("F2", "A", None, "D", "W", "Fac2", 7, "MOH_ID", "default", None)],
        "facility_uid string, level3 string, level4 string, level5 string, level6 string, "
        "level7 string, facility_level int, data_element string, disagg string, value string")
    got = {r.facility_uid: r.facility for r in integrity.null_ids_table(nulls, "A").collect()}
    assert got == {"F1": "A/P/D/Fac", "F2": "A/NA/D/W/Fac2"}
    assert integrity.null_ids_table(nulls, "B").collect()[0].message == integrity.NULLS_MESSAGE
    dups = spark.createDataFrame(
        [("A", "M1", "F1", None, 2, None), ("A", "M1", "F2", None, 2, None)],
        "country_name string, moh_id string, facility_uid string, facility string, "
        "n_sites bigint, note string")
    table = integrity.duplicate_ids_table(dups, "A")
    assert table.columns == ["moh_id", "facility_uid", "n_sites"]
    assert integrity.duplicate_ids_table(dups, "Z").columns == ["message"]
    check = integrity.integrity_check(spark, "something else", "A", None, None).collect()
    assert check[0].message == integrity.CHECK_FAILED_MESSAGE


def test_one_year_rules_of_scatter_and_reporting_counts(spark, sf001):
    assert views.scatter_points(spark, sf001, periods=[2022, 2023]).count() == 0
    assert views.scatter_points(spark, sf001, periods=[]).count() == 0
    assert views.reporting_counts(spark, sf001, periods=[2022, 2023]).count() == 0
    one = views.reporting_counts(spark, sf001, periods=[2023]).collect()
    assert one and all(r.period == 2023 for r in one)


def test_site_top_page_and_search_edge_cases(spark):
    rows = [("A", f"F{i}", "A/x/y/F", "TX_CURR", 2020, 1.0, 2.0, float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "ou string, facility_uid string, facility_path string, "
                                     "indicator string, period int, moh double, pepfar double, "
                                     "difference double")
    top = sites.site_top_page(df, 20).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(r.difference == 2.0 for r in top[:16])
    assert sites.site_search(df, "   ").count() == 50            # no words: all rows
    assert sites.site_search(df, "a/X tx_curr 2020").count() == 50
    assert sites.site_search(df, "missing").count() == 0


def test_indicator_table_order(spark, sf001):
    rows = views.indicator_table(spark, sf001).collect()
    keys = [(r.ou, r.ord if r.ord is not None else 99, r.period) for r in rows]
    assert keys == sorted(keys)
    assert not any(r.indicator in ("TX_PVLS_NUM", "TX_PVLS_DEN") and r.period < 2022
                   for r in rows)


def test_weights_sum_to_one_and_concordance_in_range(spark, sf001):
    check = views.weight_sum_check(spark, sf001)
    assert check.filter(~F.col("ok")).count() == 0
    c = views.country_summary(spark, sf001).filter(F.col("concordance").isNotNull())
    assert c.filter((F.col("concordance") < 0) | (F.col("concordance") > 1 + 1e-12)).count() == 0
    summary = views.matching_summary(spark, sf001)
    facts = views._combined(spark, sf001)
    per_ou = {r.ou: r.n for r in facts.groupBy("ou").agg(F.count(F.lit(1)).alias("n")).collect()}
    sums = {r.ou: r.n for r in summary.groupBy("ou").agg(F.sum("site_count").alias("n")).collect()
            if r.n is not None}
    assert sums == per_ou
    assert summaries.SUMMARY_KEY == ["ou", "indicator", "period"]


def test_pivot_table_aggregators(spark):
    from alignkit.operators.pivot import pivot_table
    df = spark.createDataFrame(
        [("A", 2020, 1.0, 2.0, 1), ("A", 2020, 3.0, 2.0, 2), ("A", 2021, None, 1.0, 3),
         ("B", 2020, 5.0, 0.0, 4)], "ou string, period int, x double, d double, t int")
    def cells(agg, **kw):
        out = pivot_table(df, ["ou"], "period", [2020, 2021], "x", agg, **kw).collect()
        return {r.ou: (r["2020"], r["2021"]) for r in out}
    assert cells("sum") == {"A": (4.0, None), "B": (5.0, None)}
    assert cells("count") == {"A": (2, 1), "B": (1, None)}
    assert cells("median") == {"A": (2.0, None), "B": (5.0, None)}
    assert cells("list_unique") == {"A": ("1.0, 3.0", ""), "B": ("5.0", None)}
    assert cells("last", order_by="t") == {"A": (3.0, None), "B": (5.0, None)}
    assert cells("sum_over_sum", denominator="d") == {"A": (1.0, None), "B": (None, None)}


def test_country_selection_does_not_change_a_countrys_rows(spark, odd):
    from alignkit.operators import combine
    from alignkit.sources.tables import Inputs
    inputs = Inputs(spark, odd)
    full = combine.combined_data(inputs)
    some = [r.ou_uid for r in full.select("ou_uid").distinct().orderBy("ou_uid").limit(2).collect()]
    chosen = combine.combined_data(inputs, some)
    expected = full.filter(F.col("ou_uid").isin(some)).toPandas()
    assert_same_rows(chosen, expected, ["facility_uid", "indicator", "period"])
    by_name = combine.combined_data(
        inputs, combine.country_units_named(inputs.org_units, expected["ou"].iloc[0]))
    assert by_name.count() == int((expected["ou"] == expected["ou"].iloc[0]).sum())


def test_ancestor_depths_and_ingestion_laws(spark, sf001):
    from alignkit.operators import combine, ingest
    from alignkit.sources.tables import Inputs
    inputs = Inputs(spark, sf001)
    anc = views.org_unit_ancestors(spark, sf001)
    counts = anc.groupBy("uid").agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("d"))
    levels = (inputs.facilities.select(F.col("facility_uid").alias("uid"), "level")
              .unionByName(inputs.org_units.select("uid", "level")))
    joined = counts.join(levels, "uid")
    assert joined.filter((F.col("n") != F.col("level") - 1)
                         | (F.col("d") != F.col("level") - 1)).count() == 0
    status = ingest.current_with_status(inputs.indicator_values, inputs.facilities,
                                        inputs.data_elements)
    key = ingest.VALUE_KEY
    clean_keys = combine.clean_values(inputs).select(*key)
    bad_keys = status.filter(F.col("reason").isNotNull()).select(*key)
    raw_keys = inputs.indicator_values.select(*key).distinct()
    assert clean_keys.join(bad_keys, key).count() == 0
    assert clean_keys.unionByName(bad_keys).exceptAll(raw_keys).count() == 0
    assert clean_keys.count() + bad_keys.count() == raw_keys.count()
