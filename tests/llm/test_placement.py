"""Sharding, mixing, vector search and quality scores."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from alignkit.llm import mixing, quality, sharding, vector_search

DOCS = "doc_id long, text string, source string, shard string"


def test_shards_have_gapless_slots_and_growth_moves_rows_to_the_new_shard_only(spark):
    docs = spark.createDataFrame([(i, None if i % 50 == 0 else "ä" * (i % 7), "s", "x") for i in range(4000)]
                                 + [(None, "n", "s", "x"), (5, "again", "s", "x")], DOCS)
    tree = sharding.even_tree(8)
    found = sharding.assign_shards(docs, tree, sharding.with_new_region(tree)).collect()
    assert len(found) == 4002
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(400 < len(s) < 600 for s in slots.values())
    assert 300 < sum(r.grown_shard == 8 for r in found) < 600
    text = {r.doc_id: r for r in found if r.doc_id in (50, 13)}
    assert (text[50].size, text[50].text_crc32) == (1, 0)
    assert (text[13].size, text[13].text_crc32) == (13, zlib.crc32(("ä" * 6).encode()))
    assert sharding.assign_shards(docs.limit(0), tree).count() == 0


def test_weights_set_shares_and_a_changed_weight_moves_only_its_subtree(spark):
    tree = {"a": {"r1": {0: 1.0, 1: 3.0}}, "b": {"r2": {2: 2.0}, "r3": {3: 2.0, 4: 0.0}}}
    heavier = {**tree, "a": {"r1": {0: 1.0, 1: 5.0}}}
    found = spark.range(20_000).select(sharding.shard_of(F.col("id"), tree).alias("old"),
                                       sharding.shard_of(F.col("id"), heavier).alias("new")).collect()
    counts = Counter(r.old for r in found)
    assert all(abs(counts[s] - 20_000 * w / 8) < 400 for s, w in {0: 1, 1: 3, 2: 2, 3: 2, 4: 0}.items())
    assert all(r.new in (0, 1) for r in found if r.new != r.old)


def test_mixture_follows_target_weights_and_is_reproducible(spark):
    own = random.Random(1)
    rows = [(i, "x" * own.randint(50, 150), own.choice("aaaaaaaabbc"), "x") for i in range(6000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], DOCS)
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0)], "source string, weight double")
    sizes = mixing.source_sizes(docs)
    mixed = mixing.mix(docs, mixing.source_rates(sizes, weights)).select("row.*", "copy")
    found = mixed.where("source is not null").collect()
    bytes_of = Counter()
    for r in found:
        bytes_of[r.source] += len(r.text) + 1
    total = sum(len(text) + 1 for _, text, _, _ in rows)
    assert all(abs(bytes_of[s] / total - share) < 0.03 for s, share in {"a": 0.25, "b": 0.25, "c": 0.5}.items())
    again = mixing.mix(docs.repartition(5), mixing.source_rates(sizes, weights)).select("row.*", "copy")
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix(docs.limit(0), mixing.source_rates(sizes.limit(0), weights)).count() == 0


def test_poisson_steps_are_the_distribution():
    for rate in (0.0, 0.3, 2.5, 40.0, 900.0):
        steps = mixing.poisson_steps(rate)
        pmf = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
               for k in range(len(steps))]
        assert np.allclose(steps, np.cumsum(pmf), atol=1e-9) and steps[-1] > 1 - 1e-10


def test_nearest_vectors_match_comparing_all(spark):
    own = np.random.default_rng(2)
    for count, width in ((400, 8), (300, 3)):
        vectors = own.normal(size=(count, width)).round(2)
        vectors[50:120] = vectors[50]  # many equal vectors
        rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
        odd = [(900, None, 1.0), (950, [None] * width, 1.0), (1000, [float("nan")] * width, 1.0),
               (1050, [float("inf")] * width, 1.0), (None, [1.0] * width, 1.0)]
        table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double")
        whole = np.floor(vectors * 256).astype(int)
        expected = set()
        for q in range(0, count, 10):
            best = sorted((-int(whole[q] @ whole[i]), i) for i in range(count) if i != q)[:5]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
        assert {tuple(r) for r in vector_search.nearest(table, F.col("vec_id") % 10 == 0).collect()} == expected
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert vector_search.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_search_stops_before_reading_all_rows_where_one_dimension_decides():
    vectors = np.zeros((4000, 3), int)
    vectors[:, 0] = np.arange(4000)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, item):
            found = super().__getitem__(item)
            if isinstance(item, np.ndarray):
                Counted.read += len(item)
            return found

    lists = vector_search.SortedLists(np.arange(4000), vectors)
    lists.vectors = lists.vectors.view(Counted)
    assert lists.top(np.array([1, 0, 0]), -1, 3) == [(3999, 3999), (3998, 3998), (3997, 3997)]
    assert 0 < Counted.read < 100


def test_quality_of_held_out_documents(spark):
    """Invented prose against invented tables and shouting."""
    own = random.Random(6)
    words = ["".join(own.choice("abcdefghijklm") for _ in range(own.randint(2, 8))) for _ in range(300)]

    def text(good: bool) -> str:
        chosen = [own.choice(words) for _ in range(own.randint(30, 200))]
        return " ".join(chosen) + "." if good else " | ".join(chosen) if own.random() < 0.5 else "!! ".join(chosen).upper()

    marks = [own.random() < 0.7 for _ in range(600)]
    docs = spark.createDataFrame([(i, text(m), "s", "x") for i, m in enumerate(marks)] + [(None, None, None, None), (700, "", "", "")], DOCS)
    labels = spark.createDataFrame([(i, int(m)) for i, m in enumerate(marks)], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == marks[i] for i in range(1, 600, 3)]
    assert sum(right) / len(right) > 0.95
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    unlabelled = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, unlabelled).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0
