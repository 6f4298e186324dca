"""Analyses of sites and years against plain Python and SQL over the fact table."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
import statistics
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from alignkit.operators import combine, common_sites, panels, site_log
from alignkit.plans import questions, shown, views
from alignkit.sources.tables import Inputs
from compare import assert_same_rows, duckdb_over

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["odd", "sf0001"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def con(spark, data):
    found = duckdb_over(data)
    found.execute(f"CREATE VIEW changes AS SELECT DISTINCT * FROM read_parquet('{data}/site_attribute_changes.parquet')")
    found.register("facts", combine.site_facts(Inputs(spark, data)).toPandas())
    found.execute("""CREATE MACRO alike(m, p) AS CASE WHEN m = 0 AND p = 0 THEN 1.0 ELSE least(m, p) / greatest(m, p) END""")
    return found


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (x, y), (u, v) = (tuple(map(math.radians, p)) for p in (a, b))
    part = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def test_site_history_equals_a_plain_walk(spark, data):
    changes = Inputs(spark, data).site_attribute_changes
    logs, expected = defaultdict(dict), {}
    for r in changes.collect():
        logs[r.facility_uid][r.changed_at] = (r.moh_id, r.longitude, r.latitude)

    def known(lon, lat) -> bool:
        return None not in (lon, lat) and (lon, lat) != (0, 0) and abs(lon) <= 180 and abs(lat) <= 90

    for uid, log in logs.items():
        kept = []
        for at in sorted(log):
            if not kept or log[at] != kept[-1][1]:
                kept.append((at, log[at]))
        for i, (at, own) in enumerate(kept):
            before = kept[i - 1][1] if i else None
            moved = km(before[1:], own[1:]) if i and known(*before[1:]) and known(*own[1:]) else None
            expected[uid, at] = (kept[i + 1][0] if i + 1 < len(kept) else None, *own, bool(i) and own[0] != before[0], moved)
    found = {(r.facility_uid, r.valid_from): tuple(r)[2:] for r in site_log.site_history(changes.union(changes)).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert row[:5] == expected[key][:5] and row[5] == pytest.approx(expected[key][5], abs=1e-6)


def test_fiscal_year_of_a_renumbering(spark):
    # Made up: an id that changes just before and just after a fiscal year begins, and back again.
    times = ["2019-01-01 00:00:00", "2021-09-30 23:59:59.999999", "2021-10-01 00:00:00", "2022-03-31 12:00:00"]
    rows = [("f", dt.datetime.fromisoformat(t).replace(tzinfo=UTC), moh_id, 1.0, 1.0) for t, moh_id in zip(times, "abcb", strict=True)]
    found = site_log.renumberings(spark.createDataFrame(rows, "facility_uid string, changed_at timestamp, moh_id string, longitude double, latitude double"))
    assert [tuple(r) for r in found.collect()] == [("f", 2021, "a", "b")]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_agreement_breaks_equal_all_divisions(spark):
    draw, kind = random.Random(1), "facility_uid string, facility string, ou string, indicator string, period int, moh double, pepfar double, reported_by string"
    series = {f"f{i}": sorted(draw.sample(range(2018, 2027), draw.randint(3, 9))) for i in range(120)}
    shares = {uid: [draw.choice([0.0, 0.2, 0.5, 0.9, 1.0]) for _ in years] for uid, years in series.items()}
    rows = [(uid, uid.upper(), "o", "x", year, 10 * share, 10.0, "Both") for uid, years in series.items()
            for year, share in zip(years, shares[uid], strict=True)]
    found = {r.facility_uid: tuple(r) for r in panels.agreement_breaks(spark.createDataFrame(rows + [("f0", "F0", "o", "x", 2030, None, 1.0, "PEPFAR")], kind)).collect()}
    for uid, years in series.items():
        s = shares[uid]
        cuts = [(statistics.median(s[:i]) - statistics.median(s[i:]), -i) for i in range(2, len(s) - 1)]
        drop, i = max(cuts, default=(0, 0))
        if drop < 0.3:
            assert uid not in found
        else:
            assert found[uid] == (uid, "x", "o", uid.upper(), years[-i], pytest.approx(statistics.median(s[:-i])),
                                  pytest.approx(statistics.median(s[-i:])), pytest.approx(drop), len(s))


def test_large_summaries_stay_within_bounds(spark):
    facts = spark.range(60_000).select(F.lit("o").alias("ou"), F.lit("i").alias("indicator"), F.explode(F.array(F.lit(1), F.lit(2))).alias("period"),
                                       F.concat(F.lit("f"), "id").alias("facility_uid"), "id", F.lit(None).cast("double").alias("moh"))
    facts = facts.filter("period = 1 or id < 20000").withColumn("pepfar", F.lit(1.0))
    row = common_sites.common_sites(common_sites.site_sketches(facts), [1, 2], ["PEPFAR"]).first()
    assert abs(row.n_common_approx - 20_000) < 0.05 * 60_000 and abs(row.n_any_approx - 60_000) < 0.05 * 60_000


MATCHES = """
    WITH valid AS (SELECT DISTINCT v.facility_uid, e.indicator, e.source, v.coc_uid, v.period, v.value, v.last_updated
      FROM indicator_values v JOIN data_elements e USING (de_uid) JOIN facilities f USING (facility_uid)
      WHERE e.indicator IS NOT NULL AND v.period BETWEEN 2018 AND 2026 AND v.value >= 0)
    SELECT m.facility_uid, m.indicator, m.coc_uid, m.period, m.value AS moh, m.last_updated AS moh_updated,
           p.value AS pepfar, p.last_updated AS pepfar_updated
    FROM (SELECT * FROM valid WHERE source = 'MOH') m LEFT JOIN (SELECT * FROM valid WHERE source = 'PEPFAR') p
      ON m.facility_uid = p.facility_uid AND m.indicator = p.indicator AND m.coc_uid = p.coc_uid AND m.period = p.period
      AND p.last_updated BETWEEN m.last_updated AND m.last_updated + INTERVAL 7776000 SECOND"""
MATCH_KEY = ["facility_uid", "indicator", "coc_uid", "period", "moh", "moh_updated", "pepfar", "pepfar_updated"]


def test_questions_read_the_facts_only(spark, data, con):
    found = questions.ask_facts(spark, data)
    expected = con.execute("""SELECT snu1, period, count(*) AS n_sites, sum(pepfar) AS pepfar_total FROM facts
        WHERE ou = 'Norvanda' AND indicator IN ('TX_CURR', 'TX_NEW') AND period IN (2022, 2023) AND reported_by = 'PEPFAR'
        GROUP BY snu1, period""").fetchdf()
    assert_same_rows(found, expected, ["snu1", "period"])


def test_other_statements_are_refused(spark, sf0001):
    facts = combine.combined_data(Inputs(spark, sf0001))
    spark.range(3).createOrReplaceTempView("secrets")
    spark.range(3).createOrReplaceTempView("t")
    for statement in ("DROP VIEW secrets", "SELECT * FROM secrets", "INSERT INTO secrets SELECT 1", "TABLE secrets", "CREATE TABLE x AS SELECT 1",
                      f"SELECT * FROM parquet.`{sf0001}/users.parquet`", "SELECT (SELECT max(id) FROM secrets) FROM facts(NULL, NULL, NULL)",
                      "WITH t AS (SELECT 1) SELECT * FROM t", "SELECT `reflect`('java.lang.System', 'exit', '1')", "SELECT 1; SELECT 2", "nonsense"):
        with pytest.raises(questions.Refused):
            questions.ask(facts, statement)
    assert spark.table("secrets").count() == 3
    every = questions.ask(facts, "WITH own AS (SELECT * FROM facts(NULL, NULL, NULL)) SELECT count(*) AS n FROM own").first().n
    assert every == facts.count()
    assert questions.ask(facts, "SELECT * FROM facts(NULL, array(), NULL)").count() == 0


def test_shown_tables(spark, data):
    rows, lines = shown.shown_country_tables(spark, data).collect(), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.line):
        lines[r.ou, r.report].append(r)
    names = {r.ou_name for r in Inputs(spark, data).countries.collect()}
    assert {ou for ou, _ in lines} == names
    nulls = defaultdict(list)
    for r in sorted(views.null_ids(spark, data).collect(), key=lambda r: r.facility_uid):
        nulls[r.level3].append(r.facility_uid)
    for (ou, report), own in lines.items():
        assert [r.line for r in own] == list(range(1, len(own) + 1))
        assert [r.page for r in own] == ([1] * len(own) if report == "concordance" else [i // 20 + 1 for i in range(len(own))])
        if report == "nulls":
            assert [r.cells[0] for r in own] == (nulls[ou] or ["Congratulations! You do not have any nulls."])
            assert all(r.cells[4] == "" for r in own if len(r.cells) > 1)
    table = [r for r in views.indicator_table(spark, data).collect() if r.ou in names]  # in display order
    shown_cells = [r.cells for ou in sorted({r.ou for r in table}) for r in lines[ou, "concordance"]]
    assert len(table) == len(shown_cells)
    for r, cells in zip(table, shown_cells, strict=True):
        assert cells[:2] == [r.indicator, str(r.period)] and cells[2] == (r.mapping or "—")
        assert cells[4] == ("—" if r.moh_total is None else f"{r.moh_total:,.0f}")
        assert cells[7] == "—" or abs(float(cells[7][:-1]) / 100 - r.concordance) <= 0.00005 + 1e-9


def test_raw_download_is_one_file(spark, odd, scratch_dir):
    from alignkit.plans import export
    rows = export.export_rows(spark, odd)
    found = export.write_raw_export(rows.repartition(5), scratch_dir).collect()
    for r in found:
        assert os.path.isfile(f"{scratch_dir}/{r.file_name}")
        own = duckdb.read_csv(f"{scratch_dir}/{r.file_name}", header=True, all_varchar=True, quotechar='"', escapechar='"')
        assert (own.columns, len(own)) == (export.export.EXPORT_COLUMNS, r.n_rows)


def test_pivot_has_every_year(spark, odd):
    inputs = Inputs(spark, odd)
    values = inputs.indicator_values.withColumn("period", F.when(F.col("period") == 2025, 2026).otherwise(F.col("period")).cast("int"))
    facts = combine.combined_data(inputs.with_table("indicator_values", values))
    from alignkit.operators.pivot import pivot_sum
    cells = defaultdict(float)
    for r in facts.collect():
        cells[r.ou, r.indicator, r.period] += r.ou_concordance or 0
    found = {(r.ou, r.indicator, year): r[f"p_{year}"] for r in pivot_sum(facts).collect() for year in range(2018, 2027)}
    assert {k: v for k, v in found.items() if v is not None} == pytest.approx(dict(cells))
    assert any(year == 2026 for _, _, year in cells)
