"""Exact and near deduplication, and repeated passages, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from alignkit.functions.components import connected_components
from alignkit.llm import exact_dedup, passages, simhash

DOCS = "doc_id long, text string, keep_id string"  # the last column clashes with a result's name


def invented(words: int, seed: int) -> list[str]:
    own = random.Random(seed)
    return ["".join(own.choice("abcdefghij") for _ in range(own.randint(2, 7))) for _ in range(words)]


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, text, "x") for i, text in enumerate(texts)]


TEXTS = ["a b", "a  b", "a\tb", " a b", None, "", "b", "b", "ä b", "A b", "long " * 30_000]


def test_exact_duplicates_match_grouping_by_text(spark):
    docs = spark.createDataFrame([*rows_of(TEXTS), (None, "b", "y"), (6, "b", "z")], DOCS)
    groups: dict[str, list] = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    found = exact_dedup.mark_duplicates(docs).collect()
    assert len(found) == docs.count()
    expected = {(i, min(x for x in ids if x is not None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected
    assert sorted(r.keep_id for r in found if r.kept) == sorted({e[1] for e in expected})


def test_colliding_hashes_do_not_merge_texts(spark):
    docs = spark.createDataFrame(rows_of(["ab", "cd", "ab", "efg"]), DOCS)
    found = exact_dedup.mark_duplicates(docs, hash_of=lambda text: F.length(text)).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in found} == {(0, 0, True), (1, 1, True), (2, 0, False), (3, 3, True)}


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame([*rows_of(TEXTS), (6, "b", "z")], DOCS)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 6, 8, 9, 10]
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0
    assert exact_dedup.mark_duplicates(docs.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_comparing_all_fingerprints(spark):
    texts: list[str | None] = [None, "", "One", "one", "ÄB c", "a b c d", "a b c d e", *TEXTS]
    for group in range(12):
        words = invented(150, group)
        texts.append(" ".join(words))
        for copy in range(6):
            words = list(words)
            words[(copy * 37) % 150] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([*rows_of(texts), (3, "one", "again")], DOCS)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    component = dict(zip(prints, prints, strict=True))
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= least < component[a]
            component[a] = min(component[a], least)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{prints[i]:016x}", component[i]) for i in prints}
    assert len(set(component.values())) < len(set(prints.values()))
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_groups_of_bits_find_every_pair_at_any_size(spark):
    """Thresholds are planned for up to very many rows, then used on few."""
    own = np.random.default_rng(5)
    base = own.integers(0, 2 ** 63, 150, dtype=np.uint64)
    values = set(base.tolist())
    for value in base.tolist():
        for bits in (1, 3, 4, 5):
            values.add(value ^ sum(1 << int(b) for b in own.choice(64, bits, replace=False)))
    values = sorted(values)
    expected = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 4}
    bits = np.unpackbits(np.array(values, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    for rows in (1_000, 10 ** 7, 10 ** 10):
        groups = simhash.plan_groups(rows, bits.T @ bits * rows / len(values), 4)
        assert sum(g.threshold + 1 for g in groups) == 5
        assert sorted(b for g in groups for b in g.bits) == list(range(64))
        within = {(a, b) for a, b in expected if any(
            (((a ^ b) & sum(1 << x for x in g.bits)).bit_count() <= g.threshold) for g in groups)}
        assert within == expected
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 4).distinct().collect()
    assert {tuple(sorted((r.a % 2 ** 64, r.b % 2 ** 64))) for r in links} == expected


def test_thousands_of_near_copies_are_connected_with_few_comparisons(spark):
    """One text's fingerprint with up to four bits changed, and a few that are only near those."""
    own, base = np.random.default_rng(8), 0x5A5A_0F0F_1234_7777
    values = {base: 9}
    while len(values) < 3_000:
        values.setdefault(base ^ sum(1 << int(b) for b in own.choice(64, own.integers(1, 5), replace=False)), 1)
    chained = [base ^ 0b1111, base ^ 0b11111111, base ^ 0b11111111 ^ (0b1111 << 40)]
    values |= dict.fromkeys(chained, 1)
    signed = [(v - (1 << 64) if v >> 63 else v, n) for v, n in values.items()]
    distinct = spark.createDataFrame(signed, "fingerprint long, copies long")
    groups = simhash.plan_groups(*simhash.bit_statistics(distinct), 4)
    pairs = len(values) * (len(values) - 1) // 2
    assert simhash.to_compare(simhash.shared_keys(distinct, groups, 4)).count() < pairs / 50
    found = connected_components(simhash.connecting_links(distinct, 4), "a", "b")
    assert found.count() == len(values) and found.select("component").distinct().count() == 1


def test_near_duplicates_with_null_and_repeated_ids_leave_one_row_each(spark):
    a, b, c, d = (" ".join(invented(80, seed)) for seed in (31, 32, 33, 34))
    docs = spark.createDataFrame([(None, a, "x"), (None, b, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"),
                                  (7, d.upper(), "x"), (None, c, "x")], DOCS)
    kept = [(r.doc_id, r.text.lower()) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (7, c), (7, d)], key=str)


def test_repeated_passages_are_found_with_their_places(spark):
    shared, other = invented(60, 1), invented(55, 2)
    edited = [w if i % 15 else "edited" for i, w in enumerate(shared + other)]
    texts = [
        " ".join(invented(200, 10) + shared + invented(90, 11)),
        " ".join(invented(30, 12) + other),
        "\n".join(invented(45, 13) + shared + invented(300, 14)),
        " ".join(invented(80, 15) + edited + invented(20, 16)),
        " ".join(invented(400, 17)),
        " ".join(other[:40] + invented(200, 18)),  # too short to count
        None, "", "a b c", " ".join(invented(400, 17)),
    ]
    docs = spark.createDataFrame([*rows_of(texts), (None, texts[0], "x")], DOCS)
    found = {(r.doc_id, r.source_doc_id): r for r in passages.repeated_passages(docs.repartition(1)).collect()}
    assert set(found) == {(2, 0), (3, 0), (3, 1), (9, 4)}
    exact = found[2, 0]
    assert (exact.start, exact.words, exact.source_start, exact.source_words, exact.similarity) == (45, 60, 200, 60, 1.0)
    assert found[9, 4].words == 400
    assert 0.8 <= found[3, 0].similarity < 1
    spread = passages.repeated_passages(docs.repartition(6)).collect()
    assert {r.doc_id for r in spread} == {2, 3, 9} and all(r.source_doc_id < r.doc_id for r in spread)
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passage_whose_halves_occurred_apart_is_found(spark):
    shared = invented(60, 1)
    edited = [w if i % 20 else "edited" for i, w in enumerate(shared, 10)]
    texts = [invented(50, 10) + shared[:30] + invented(50, 11), invented(70, 12) + shared[30:] + invented(50, 13),
             invented(40, 14) + shared + invented(50, 15), invented(90, 16) + shared + invented(50, 17),
             invented(20, 18) + edited + invented(50, 19)]
    docs = spark.createDataFrame(rows_of([" ".join(t) for t in texts]), DOCS)
    for parts in 1, 5:
        found = passages.repeated_passages(docs.repartition(parts)).collect()
        assert {r.doc_id for r in found} == {3, 4}
        assert {(r.source_doc_id, r.start, r.words, r.source_start) for r in found if r.doc_id == 3} == {(2, 90, 60, 40)}


def test_passages_made_of_common_lines_are_found(spark):
    # Made up: texts put together from common lines, so that most seeds occurred elsewhere before; some copied with edits.
    own, lines = random.Random(9), [invented(own_length, 500 + i) for i, own_length in enumerate([12, 18, 25, 31] * 8)]
    texts = []
    for i in range(150):
        body = [invented(20, 900 + i), *(own.choice(lines) if own.random() < 0.6 else invented(25, 5000 + 10 * i + n) for n in range(8))]
        if i % 3 == 2:
            start = own.randrange(60)
            body.append([w if own.random() > 0.04 else "edited" for w in texts[own.randrange(len(texts))][start:start + 80]])
        texts.append([word for part in body for word in part])
    first, exact = {}, set()
    for i, words in enumerate(texts):
        runs = {tuple(words[k:k + 50]) for k in range(len(words) - 49)}
        if any(first.setdefault(run, i) != i for run in runs):
            exact.add(i)
    edited = set(range(5, 150, 3))
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows_of([" ".join(t) for t in texts]), DOCS).repartition(5)).collect()}
    assert len(exact) > 20 and len(exact & found) >= 0.98 * len(exact)
    assert len(edited & found) >= 0.9 * len(edited)


def test_many_documents_with_one_passage_link_to_earlier_ones(spark):
    shared = invented(70, 1)
    docs = spark.createDataFrame(rows_of([" ".join(invented(40, 100 + i) + shared) for i in range(60)]), DOCS)
    found = passages.repeated_passages(docs.repartition(7)).collect()
    assert {r.doc_id for r in found} == set(range(1, 60))
    assert all(r.source_doc_id < r.doc_id and r.words == 70 for r in found)


def test_words_repeated_over_and_over_are_a_passage(spark):
    repeated = ["again"] * 120 + ["and", "again"] * 60
    docs = spark.createDataFrame(rows_of([
        " ".join(invented(40, 1) + repeated), " ".join(invented(90, 2) + repeated + invented(70, 3)),
        " ".join(invented(200, 4))]), DOCS)
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.source_doc_id) for r in found} == {(1, 0)}
    assert max(r.words for r in found) > 100


def test_chain_is_the_best_ascending_series(monkeypatch):
    monkeypatch.setattr(passages, "WIDEST_GAP", 1000)
    own = random.Random(4)
    for _ in range(60):
        here = np.array(sorted(own.sample(range(60), 9)))
        there = np.array([own.randint(0, 40) for _ in here])

        def best(i: int) -> float:
            return passages.MATCH_GAIN + max([0.0, *(
                best(j) - passages.WORD_COST * (here[i] - here[j] + there[i] - there[j])
                for j in range(i) if there[j] < there[i])])

        chain = passages.chains(here, there)[0]
        score = passages.MATCH_GAIN * len(chain) - passages.WORD_COST * (
            here[chain[-1]] - here[chain[0]] + there[chain[-1]] - there[chain[0]])
        assert abs(score - max(best(i) for i in range(len(here)))) < 1e-9


def test_common_words_match_the_usual_table():
    own = random.Random(3)
    for _ in range(100):
        a, b = ([own.choice([b"a", b"b", b"c", b"d"]) for _ in range(own.randint(0, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert passages.common_words(a, b) == table[-1][-1]
