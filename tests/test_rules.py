"""Missing-value rules, rounding, revision choice and the mapping cascade, on small
frames built here (including the awkward rows: ties, NULLs, zeros, repeats)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alignkit.functions import columns as C
from alignkit.operators import dashboard, ingest, summaries

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


RAW = ("facility_uid string, de_uid string, coc_uid string, period int, value double, "
       "last_updated timestamp, ou_uid string, comment string")


def test_current_revision_latest_then_greatest_value_null_lowest(spark):
    rows = [
        ("f1", "d1", "c1", 2020, 5.0, ts(2021, 1, 1), "o1", None),
        ("f1", "d1", "c1", 2020, 7.0, ts(2021, 1, 1), "o1", None),   # tie on time: 7 wins
        ("f1", "d1", "c1", 2020, None, ts(2021, 1, 1), "o1", None),  # NULL ranks lowest
        ("f1", "d1", "c1", 2020, 1.0, ts(2020, 1, 1), "o1", None),   # older
        ("f2", "d1", "c1", 2020, 3.0, ts(2020, 1, 1), "o1", None),
        ("f2", "d1", "c1", 2020, None, ts(2022, 1, 1), "o1", "x"),   # deletion is current
        ("f2", "d1", "c1", 2020, None, ts(2022, 1, 1), "o1", "x"),   # exact repeat
    ]
    cur = {(r.facility_uid): (r.value, r.last_updated.year)
           for r in ingest.current_revisions(spark.createDataFrame(rows, RAW)).collect()}
    assert cur == {"f1": (7.0, 2021), "f2": (None, 2022)}


def test_validation_reason_order(spark):
    raw = spark.createDataFrame([
        ("zz", "bad", "c", 1990, -1.0, ts(2021, 1, 1), "o", None),  # unknown facility first
        ("f1", "bad", "c", 1990, -1.0, ts(2021, 1, 1), "o", None),  # then unknown element
        ("f1", "dm", "c", 2031, -1.0, ts(2021, 1, 1), "o", None),   # then period
        ("f1", "dm", "c", 2020, None, ts(2021, 1, 1), "o", None),   # then missing value
        ("f1", "dm", "c2", 2020, -1.0, ts(2021, 1, 1), "o", None),  # then negative
        ("f1", "dr", "c", 2020, 1.0, ts(2021, 1, 1), "o", None),    # element without indicator
        ("f1", "de", "c", 2020, 1.0, ts(2021, 1, 1), "o", None),    # EMR element: not a value
        ("f1", "dp", "c", 2020, 0.0, ts(2021, 1, 1), "o", None),    # valid zero
    ], RAW)
    facilities = spark.createDataFrame([("f1", "F", "p", 6)],
                                       "facility_uid string, facility_name string, "
                                       "parent_uid string, level int")
    elements = spark.createDataFrame(
        [("dm", "n", "TX_CURR", "MOH"), ("dp", "n", "TX_CURR", "PEPFAR"),
         ("dr", "n", None, "MOH"), ("de", "n", "TX_CURR", "EMR")],
        "de_uid string, de_name string, indicator string, source string")
    got = {(r.facility_uid, r.de_uid, r.period, r.coc_uid): r.reason for r in
           ingest.current_with_status(raw, facilities, elements).collect()}
    assert got == {
        ("zz", "bad", 1990, "c"): "unknown_facility",
        ("f1", "bad", 1990, "c"): "unknown_element",
        ("f1", "dm", 2031, "c"): "bad_period",
        ("f1", "dm", 2020, "c"): "null_value",
        ("f1", "dm", 2020, "c2"): "negative_value",
        ("f1", "dr", 2020, "c"): "unknown_element",
        ("f1", "de", 2020, "c"): "unknown_element",
        ("f1", "dp", 2020, "c"): None,
    }


def test_strict_sum_and_similarity(spark):
    df = spark.createDataFrame([("a", 1.0, 0.0, 0.0), ("a", None, 2.0, 4.0), ("b", 2.0, 3.0, 0.0)],
                               "g string, x double, moh double, pepfar double")
    out = {r.g: r.s for r in df.groupBy("g").agg(C.strict_sum("x").alias("s")).collect()}
    assert out == {"a": None, "b": 2.0}
    sims = [r.s for r in df.select(C.similarity("moh", "pepfar").alias("s")).collect()]
    assert sims == [1.0, 0.5, 0.0]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.285,), (-0.125,), (2.5,), (1234567.5,)], "x double")
    got = df.select(C.round_half_up("x", 2).alias("r2"), C.round_half_up("x", 0).alias("r0"),
                    C.fixed_decimals_text(F.col("x"), 2).alias("t"),
                    C.thousands_text("x").alias("k")).collect()
    assert [r.r2 for r in got] == [0.29, -0.13, 2.5, 1234567.5]
    assert [r.r0 for r in got] == [0.0, -0.0, 3.0, 1234568.0]
    assert [r.t for r in got] == ["0.29", "-0.13", "2.50", "1234567.50"]
    assert [r.k for r in got[2:]] == ["3", "1,234,568"]


def test_in_list_filters(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    assert df.filter(C.in_list("x", None)).count() == 3
    assert df.filter(C.in_list("x", [])).count() == 0
    assert df.filter(C.in_list("x", ["a"])).count() == 1
    assert df.filter(~C.in_list("x", ["a"])).count() == 2   # NULL is not a member


def test_paths_print_missing_parts_as_na(spark):
    df = spark.createDataFrame([("O", None, "D", None, "F"), ("O", "P", "D", "W", " F ")],
                               "ou string, snu1 string, snu2 string, snu3 string, facility string")
    assert [r.p for r in df.select(C.hierarchy_path().alias("p")).collect()] == \
        ["O/NA/D/F", "O/P/D/W/ F "]


def test_late_flag_boundary_and_utc_month(spark):
    end = dt.datetime(2020, 9, 30, 23, 59, 59, 999999, tzinfo=UTC)
    year = dt.timedelta(days=365)
    df = spark.createDataFrame(
        [(2020, end + year), (2020, end + year + dt.timedelta(microseconds=1)),
         (2020, ts(2020, 10, 31, 23, 30))], "period int, t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(C.is_late("t", "period").alias("late"),
                        C.utc_month("t").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.late for r in got] == [False, True, False]
    assert [r.m for r in got] == [dt.date(2021, 9, 1), dt.date(2021, 10, 1), dt.date(2020, 10, 1)]


def test_mapping_cascade_every_branch(spark):
    rows = [
        (2022, None, "Fine", "Data Fine", "Data Fine"),        # from 2022: recorded result
        (2021, None, None, "X", None),                         # undecided test -> NULL
        (2021, None, "Coarse", "X", "Mapping Coarse"),
        (2021, None, "Fine", "X", "Mapping Fine"),
        (2021, None, "None", "X", "No Mapping"),
        (2021, 5.0, None, "X", "No Mapping"),
        (2021, 5.0, "None", "X", "No Mapping"),
        (2021, 5.0, "Fine", "X", "Data Fine"),
        (2021, 5.0, "Coarse", "X", "Data Coarse"),
        (2021, 5.0, "Fine (65+)", "X", "X"),
        (2021, None, "fine", "X", "X"),                        # case-sensitive
    ]
    df = spark.createDataFrame(rows, "period int, moh_total double, has_disag_mapping string, "
                                     "has_mapping_result_data string, expected string")
    for r in df.select(summaries.mapping_status().alias("m"), "expected").collect():
        assert r.m == r.expected


def test_disaggregation_status_strips_one_prefix(spark):
    df = spark.createDataFrame([(None, "Data Fine"), ("None", "Mapping Coarse"),
                                ("Fine (50+)", "x"), (None, "Data Data Fine"), (None, None)],
                               "has_disag_mapping string, has_mapping_result_data string")
    got = [r.d for r in df.select(dashboard.disaggregation_status().alias("d")).collect()]
    assert got == ["Fine", "Coarse", "Fine (50+)", "Data Fine", None]


def test_full_join_with_history_keeps_both_sides(spark):
    combined = spark.createDataFrame(
        [("A", "TX_CURR", 2020, 10.0, 10.0, "Both", 1.0),
         ("A", "TX_CURR", 2021, 10.0, 8.0, "Both", None)],
        "ou string, indicator string, period int, moh double, pepfar double, "
        "reported_by string, ou_concordance double")
    history = spark.createDataFrame(
        [("A", 2020, "TX_CURR", "Fine", "Data Fine", "Yes", ts(2021, 1, 1)),
         ("A", 2020, "TX_CURR", "Fine", "Data Fine", "Yes", ts(2021, 1, 1)),   # repeat
         ("B", 2019, "HTS_TST", None, None, "No", ts(2021, 1, 1))],
        "ou_name string, period int, indicator string, has_disag_mapping string, "
        "has_mapping_result_data string, has_results_data string, imported_at timestamp")
    got = {(r.ou, r.indicator, r.period): (r.moh_aligned, r.concordance, r.has_results_data)
           for r in summaries.country_summary(combined, history).collect()}
    assert got == {("A", "TX_CURR", 2020): (1, 1.0, "Yes"),
                   ("A", "TX_CURR", 2021): (1, None, None),
                   ("B", "HTS_TST", 2019): (None, None, "No")}
    empty = summaries.country_summary(combined, history, indicators=[]).count()
    assert empty == 0


def test_null_keys_match_in_the_history_join(spark):
    combined = spark.createDataFrame(
        [("A", None, 2020, 1.0, 1.0, "Both", 1.0)],
        "ou string, indicator string, period int, moh double, pepfar double, "
        "reported_by string, ou_concordance double")
    history = spark.createDataFrame(
        [("A", 2020, None, "Fine", "Data Fine", "Yes", ts(2021, 1, 1))],
        "ou_name string, period int, indicator string, has_disag_mapping string, "
        "has_mapping_result_data string, has_results_data string, imported_at timestamp")
    rows = summaries.country_summary(combined, history).collect()
    assert len(rows) == 1 and rows[0].moh_aligned == 1 and rows[0].has_results_data == "Yes"


def test_distinct_count_counts_missing_as_a_value_and_menu_years_as_numbers(spark):
    df = spark.createDataFrame([("g", "a"), ("g", None), ("g", "a"), ("h", None)],
                               "g string, u string")
    got = {r.g: r.n for r in df.groupBy("g").agg(
        C.count_distinct_with_null("u").alias("n")).collect()}
    assert got == {"g": 2, "h": 1}
    years = spark.createDataFrame([(2018,), (2019,)], "period int")
    assert years.filter(C.in_list("period", C.as_int_list(["2019"]))).count() == 1


def test_unknown_indicator_sorts_last_and_zero_sites_give_no_ratio(spark):
    summary = spark.createDataFrame(
        [("A", "ZZ_NEW", 2023, None, None, None, None, None, "Data Fine", "Yes"),
         ("A", "HTS_TST", 2023, 1.0, 1.0, 1, 1.0, "Fine", "Data Fine", "Yes")],
        "ou string, indicator string, period int, moh_total double, pepfar_total double, "
        "moh_aligned bigint, concordance double, has_disag_mapping string, "
        "has_mapping_result_data string, has_results_data string")
    rows = summaries.indicator_table(summary).collect()
    assert [(r.indicator, r.ord) for r in rows] == [("HTS_TST", 1), ("ZZ_NEW", None)]
    facts = spark.createDataFrame(
        [("A", "TX_CURR", 2023, 5.0, None, "MOH", None, None)],
        "ou string, indicator string, period int, moh double, pepfar double, "
        "reported_by string, ou_concordance double, absolute_difference double")
    history = spark.createDataFrame([], "ou_name string, period int, indicator string, "
                                        "has_disag_mapping string, "
                                        "has_mapping_result_data string, "
                                        "has_results_data string, imported_at timestamp")
    (d,) = dashboard.dashboard(facts, history).collect()
    assert (d.moh_sites, d.pepfar_sites, d.pct_moh_supported, d.pct_results_supported,
            d.abs_diff, d.abs_diff_text) == (1, 0, None, None, None, None)
