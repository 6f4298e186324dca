"""Operators without a SQL statement, checked against brute force in plain Python
or against held-out data, on frames built here (with a hot group and ties)."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from alignkit.functions.quantiles import exact_median
from alignkit.functions.topk import top_k_per_group
from alignkit.operators import approx, imputation, integrity, sites


def test_top_k_with_hot_group_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{rnd.randrange(40)}"   # a third in one group
        rows.append((g, f"id{i:05d}", float(rnd.randrange(50))))   # many ties
    df = spark.createDataFrame(rows, "g string, id string, v double")
    k = 7
    got_rn = {(r.g, r.rank): r.id for r in top_k_per_group(
        df, ["g"], [F.desc("v"), F.asc("id")], k, salt_col="id", buckets=16).collect()}
    by_group = defaultdict(list)
    for g, i, v in rows:
        by_group[g].append((v, i))
    want_rn = {}
    for g, items in by_group.items():
        ordered = sorted(items, key=lambda t: (-t[0], t[1]))
        for pos, (v, i) in enumerate(ordered[:k], start=1):
            want_rn[(g, pos)] = i
    assert got_rn == want_rn


def test_discordance_ranks_with_large_ties_match_brute_force(spark):
    rnd = random.Random(8)
    rows = [("A", "X", 2020, f"f{i}", float(rnd.choice([0, 0, 0, 1, 2, 3])), "Both") for i in range(900)]
    rows += [("B", "X", 2020, f"g{i}", 0.0, "Both") for i in range(400)]     # all tied
    rows += [("C", "X", 2020, f"h{i}", float(i // 2), "Both") for i in range(60)]
    df = spark.createDataFrame(rows, "ou string, indicator string, period int, facility_uid string, "
                                     "absolute_difference double, reported_by string")
    got = {(r.ou, r.facility_uid): (r.rank, r.share) for r in sites.facility_discordance_rank(df).collect()}
    want = {}
    for ou in "ABC":
        values = {r[3]: r[4] for r in rows if r[0] == ou}
        total = sum(values.values())
        for uid, value in values.items():
            rank = 1 + sum(1 for other in values.values() if other > value)
            if rank <= 10:
                want[ou, uid] = (rank, value / total if total else None)
    assert got == want


def test_a_long_chain_of_shared_ids_and_coordinates_is_one_cluster(spark):
    rows = [(f"F{i:04d}", f"M{i // 2}", float((i + 1) // 2), 1.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "facility_uid string, moh_id string, longitude double, latitude double")
    got = integrity.duplicate_id_clusters(df).collect()
    assert len(got) == 1000
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("F0000", 1000)}


def test_median_of_a_group_without_a_name(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 5.0), ("a", 2.0)], "g string, x double")
    assert {r.g: r.median for r in exact_median(df, ["g"], "x").collect()} == {None: 3.0, "a": 2.0}


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(m), len(m)) for m in groups.values() if len(m) > 1 for n in m}


def test_duplicate_clusters_match_union_find(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        uid = f"F{i:04d}"
        moh = None if i % 11 == 0 else f"M{rnd.randrange(150)}"
        xy = rnd.choice([None, (0.0, 0.0), (1.0, 2.0), (float(rnd.randrange(300)), 5.5)])
        lon, lat = (None, None) if xy is None else xy
        rows.append((uid, moh, lon, lat))
    rows.append(("F0001", rows[1][1], rows[1][2], rows[1][3]))    # exact repeat of a row
    rows.append(("F9999", "M-hot", -0.0, 7.0))                     # -0.0 equals 0.0
    rows.append(("F9998", "M-x", 0.0, 7.0))
    df = spark.createDataFrame(rows, "facility_uid string, moh_id string, longitude double, "
                                     "latitude double")
    got = {r.facility_uid: (r.cluster_id, r.cluster_size)
           for r in integrity.duplicate_id_clusters(df).collect()}
    uniq = {r[0]: r for r in rows}
    pairs, by_key = [], defaultdict(list)
    for uid, moh, lon, lat in uniq.values():
        if moh is not None:
            by_key[("id", moh)].append(uid)
        if lon is not None and lat is not None and not (lon == 0 and lat == 0):
            by_key[("xy", lon + 0.0, lat + 0.0)].append(uid)
    for members in by_key.values():
        pairs += [(members[0], m) for m in members[1:]]
    assert got == _components(pairs, list(uniq))


def test_approximate_counts_and_quantiles_within_bounds(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(20000):
        g = "big" if i % 2 == 0 else f"s{i % 37}"
        rows.append((g, "TX_CURR", 2020, "Both", f"fac{rnd.randrange(8000)}",
                     float(rnd.randrange(1, 400)), float(rnd.randrange(1, 400))))
    df = spark.createDataFrame(rows, "ou string, indicator string, period int, "
                                     "reported_by string, facility_uid string, moh double, "
                                     "pepfar double")
    exact = {r.ou: r.n for r in df.groupBy("ou").agg(F.count_distinct("facility_uid")
                                                     .alias("n")).collect()}
    for r in approx.approx_site_counts(df).collect():
        e = exact[r.ou]
        assert abs(r.n_sites_approx - e) <= 0.15 * e + 1
    s = sorted(min(m, p) / max(m, p) for _, _, _, _, _, m, p in rows)
    n = len(s)
    (q,) = approx.approx_concordance_quantiles(df).collect()
    assert q.n == n
    for p, value in ((0.1, q.q10), (0.5, q.q50), (0.9, q.q90)):
        ranks = [i + 1 for i, x in enumerate(s) if x == value]
        assert ranks, "the quantile must be one of the values"
        lo, hi = p * n - 0.01 * n - 1, p * n + 0.01 * n + 1
        assert any(lo <= rk <= hi for rk in ranks)


def test_imputation_beats_naive_on_held_out_rows(spark):
    # Made-up facilities: each ministry reports a fixed share of the donor value
    # (between 0.5 and 1.5) with small noise, so the share can be learned.
    rnd = random.Random(11)
    rows = []
    for f in range(300):
        share = 0.5 + rnd.random()
        for year in range(2018, 2026):
            pepfar = float(rnd.randrange(50, 500))
            moh = round(pepfar * share * (0.95 + 0.1 * rnd.random()))
            rows.append(("O1", "OU", "S1", "S2", f"fac{f}", "TX_CURR", year, float(moh),
                         pepfar, "Both"))
    df = spark.createDataFrame(rows, "ou string, ou_uid string, snu1_uid string, "
                                     "snu2_uid string, facility_uid string, indicator string, "
                                     "period int, moh double, pepfar double, reported_by string")
    (r,) = imputation.holdout_error(df).collect()
    assert r.n > 0
    assert r.model_mae < 0.5 * r.naive_mae


def test_exact_median_matches_brute_force(spark):
    from statistics import median

    from alignkit.functions.quantiles import exact_median
    rnd = random.Random(9)
    rows = []
    for i in range(30000):
        g = "hot" if i % 3 else f"g{i % 50}"
        v = float(rnd.randrange(0, 200)) if i % 5 else rnd.random()   # ties and spread
        rows.append((g, None if i % 97 == 0 else v))
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=100).collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    assert got == {g: median(vs) for g, vs in by.items()}


def test_approximations_on_the_fact_table_meet_their_error_bounds(spark, sf001):
    from alignkit.functions.columns import similarity
    from alignkit.plans import views
    facts = views._combined(spark, sf001).cache()
    try:
        key = ["ou", "indicator", "period", "reported_by"]
        exact = {tuple(r[:4]): r.n for r in facts.groupBy(*key).agg(
            F.count_distinct("facility_uid").alias("n")).collect()}
        got = {tuple(r[:4]): r.n_sites_approx for r in approx.approx_site_counts(facts).collect()}
        assert set(got) == set(exact)
        errors = [abs(got[k] - e) for k, e in exact.items()]
        assert all(err <= 0.15 * e + 1 for err, e in zip(errors, exact.values()))
        within = sum(err <= 0.05 * e + 1 for err, e in zip(errors, exact.values()))
        assert within >= 0.95 * len(exact)
        values = defaultdict(list)
        for r in (facts.filter(F.col("reported_by") == "Both")
                  .select("indicator", "period", similarity("moh", "pepfar").alias("s"))
                  .collect()):
            values[(r.indicator, r.period)].append(r.s)
        for q in approx.approx_concordance_quantiles(facts).collect():
            s = sorted(values[(q.indicator, q.period)])
            n = len(s)
            assert q.n == n
            for p, v in ((0.1, q.q10), (0.5, q.q50), (0.9, q.q90)):
                ranks = [i + 1 for i, x in enumerate(s) if x == v]
                lo, hi = p * n - 0.01 * n - 1, p * n + 0.01 * n + 1
                assert any(lo <= rk <= hi for rk in ranks)
    finally:
        facts.unpersist()
