"""The free pivot, revisions, outliers and published reports, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from alignkit.operators import pivot, revisions
from alignkit.plans import reports, views
from alignkit.sources.tables import Inputs

UTC = dt.timezone.utc


@pytest.mark.parametrize("aggregator", ["Median", "Count", "Count Unique Values", "Sum", "Minimum"])
def test_free_pivot_matches_grouping_in_python(spark, aggregator):
    rows = [(ou, s, e, x) for i, (ou, s, e) in enumerate(
        [("A", "s1", True), ("A", None, False), ("B", "s1", None), ("A", "s1", None)])
        for x in [None, *[float((i * 7 + j) % 5) for j in range(6 + i)]]]
    rows.append(("C", "s", True, None))
    facts = spark.createDataFrame(rows, "ou string, snu1 string, emr boolean, x double")
    groups = defaultdict(list)
    for ou, s, e, x in rows:
        for key in (("cell", ou, s, e), ("row", ou, s, None), ("column", None, None, e), ("grand", None, None, None)):
            groups[key].append(x)
    apply = {"Median": statistics.median, "Count Unique Values": lambda v: len(set(v)), "Sum": sum, "Minimum": min}

    def value(xs: list):
        present = [x for x in xs if x is not None]
        if aggregator == "Count":
            return len(xs)
        if not present:
            return 0 if aggregator == "Count Unique Values" else None
        return apply[aggregator](present)

    got = pivot.pivot_with_totals(facts, ["ou", "snu1"], ["emr"], "x", aggregator).collect()
    assert len(got) == len(groups)
    assert {(r.total_kind, r.ou, r.snu1, r.emr): (r.value, r.n_rows) for r in got} == {
        k: (value(v), len(v)) for k, v in groups.items()}


def test_restated_results_name_what_changed(spark, sf0001):
    columns = ("ou string, indicator string, period int, facility_uid string, moh double, pepfar double, "
               "reported_by string, ou_concordance double")

    def facts(*rows):
        return spark.createDataFrame([("A", "X", *r) for r in rows], columns)

    old = facts((2020, "f1", 1.0, 2.0, "Both", 0.5), (2020, "f2", None, 2.0, "PEPFAR", None),
                (2021, "f1", 1.0, 1.0, "Both", 1.0), (2022, "f1", 3.0, None, "MOH", None))
    new = facts((2020, "f1", 1.0, 2.0, "Both", 0.25), (2020, "f2", 2.0, 2.0, "Both", 0.5), (2020, "f3", 1.0, None, "MOH", None),
                (2021, "f1", 1.0, 1.0 + 1e-12, "Both", 1.0), (2023, "f1", 1.0, 1.0, "Both", None))
    got = {r.period: tuple(r)[3:] for r in revisions.restated_results(old, new).collect()}
    assert got == {2020: ("restated", 3, 2, 0.5, 0.75), 2021: ("unchanged", 1, 0, 1.0, 1.0),
                   2022: ("withdrawn", 1, 1, None, None), 2023: ("added", 1, 1, None, None)}
    later = views.restated_results(spark, sf0001, dt.datetime(2100, 1, 1, tzinfo=UTC))
    assert {r.status for r in later.select("status").distinct().collect()} == {"unchanged"}


def test_suspect_values_are_judged_by_the_sites_other_years(spark):
    series = {"f1": {2018: 1.0, 2019: 3.0, 2020: 500.0}, "f2": {2018: 1.0, 2019: 900.0},
              "f3": {2018: 0.0, 2019: 0.0, 2020: 50.0}, "f4": {2018: 5.0, 2019: 500.0, 2020: 5.0, 2021: 6.0}}
    clean = spark.createDataFrame([(f, "d", "c", y, v, "X", "MOH") for f, own in series.items() for y, v in own.items()],
                                  "facility_uid string, de_uid string, coc_uid string, period int, value double, "
                                  "indicator string, source string")
    suspects = revisions.suspect_values(clean)
    assert {(r.facility_uid, r.period, r.value, r.median) for r in suspects.collect()} == {
        ("f1", 2020, 500.0, 2.0), ("f4", 2019, 500.0, 5.0)}
    facts = spark.createDataFrame(
        [("A", "X", 2020, "f1", 500.0, 1000.0, "Both"), ("A", "X", 2020, "f2", 10.0, 10.0, "Both"),
         ("A", "X", 2019, "f4", 1.0, 1.0, "Both"), ("A", "X", 2018, "f4", 1.0, 2.0, "Both")],
        "ou string, indicator string, period int, facility_uid string, moh double, pepfar double, reported_by string")
    got = {r.period: tuple(r)[3:] for r in revisions.concordance_without(facts, suspects).collect()}
    assert got == {2020: (2, 1, 510 / 1010, 1.0), 2019: (1, 1, 1.0, None), 2018: (1, 0, 0.5, 0.5)}


def test_published_reports_match_their_views_and_are_replaced(spark, sf0001, scratch_dir):
    first = {(r.ou, r.report): r.n_rows for r in reports.publish_country_reports(
        spark, sf0001, ["TX_CURR", "HTS_TST"], [2020, 2021], scratch_dir).collect()}
    again = {(r.ou, r.report): r.n_rows for r in reports.publish_country_reports(
        spark, sf0001, ["TX_CURR", "HTS_TST"], [2020, 2021], scratch_dir).collect()}
    assert first == again
    countries = {r.ou_name for r in Inputs(spark, sf0001).countries.collect()}
    assert {ou for ou, _ in first} == countries
    chosen = F.col("indicator").isin("TX_CURR", "HTS_TST") & F.col("period").isin(2020, 2021)
    for name, rows in (("site_table", views.site_table(spark, sf0001).filter(chosen)),
                       ("pivot_totals", views.pivot_totals(spark, sf0001))):
        expected = {r.ou: r["count"] for r in rows.groupBy("ou").count().collect()}
        assert {ou: n for (ou, report), n in first.items() if report == name and n} == {
            ou: n for ou, n in expected.items() if ou in countries}
    without = {ou for ou, report in first if report == "no_data"}
    assert all((ou, "dashboard") not in first for ou in without)
    ou = max((n, ou) for (ou, report), n in first.items() if report == "dashboard")[1]
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch_dir}/dashboard/data") for f in names
             if f"ou={ou}" in d and f.endswith(".parquet")]
    years = [r.period for r in spark.read.parquet(files[-1]).collect()]
    assert years and years == sorted(years, reverse=True)


def test_all_pages_hold_each_filtered_row_once(spark, sf0001):
    indicators, periods = ["TX_CURR", "HTS_TST"], [2019, 2021]
    pages = views.site_top20_filtered(spark, sf0001, indicators, periods)
    rows = views.site_table(spark, sf0001, indicators, periods)
    assert pages.select(*rows.columns).exceptAll(rows).count() == 0 and pages.count() == rows.count()
    first = views.site_top20_filtered(spark, sf0001, None, None, 1).drop("page")
    assert first.exceptAll(views.site_top20(spark, sf0001)).count() == 0 < first.count()
