"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from alignkit.llm import merkle


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and each leaf's (place, run) from leaf to root."""
    places, steps = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for own, place in zip(steps, places, strict=True):
            own.append((place % 16, runs[place // 16]))
        places, level = [p // 16 for p in places], [h("".join(run)) for run in runs]
    return level[0], steps


def test_proofs_equal_plain_trees(spark):
    # Sizes around one, two, three and four levels; one source needs two rounds of exchange.
    sizes = {None: 1, "": 16, "b": 17, "a": 256, "é": 257, "z": 4097, "big": 70_000, **{f"s{i}": 2 for i in range(15)}}
    rows = [(i, source) for source, n in sizes.items() for i in range(n)]
    docs = (spark.createDataFrame(rows, "doc_id long, source string").repartition(7)
            .withColumn("text", F.concat(F.lit("t"), "doc_id")).withColumn("leaf", F.lit("not a hash")))
    found = merkle.manifest(docs, merkle.leaf(F.col("doc_id"), F.col("source"), F.col("text")), extra=F.col("text")).select(
        "*", merkle.siblings_hash().alias("proof"), merkle.folded(F.col("leaf")).alias("folded"),
        merkle.folded(F.sha2("leaf", 256)).alias("wrong")).drop("steps").collect()
    assert len(found) == len(rows)
    subroots, leaves = {}, {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = "-" if source is None else f"{len(source.encode())}:{source}"
        leaves[source] = [h(f"{len(str(i))}:{i}{own}{len(str(i)) + 1}:t{i}") for i in range(sizes[source])]
        subroots[source] = tree(leaves[source])
    root, top = tree([r for r, _ in subroots.values()])
    above = dict(zip(subroots, top, strict=True))
    places = defaultdict(dict)
    for r in found:
        # The key of the source is found again by its root.
        places[r.subroot][r.doc_id] = r
    for source, (subroot, steps) in subroots.items():
        assert len(places[subroot]) == sizes[source]
        for i in {0, 1, sizes[source] // 2, sizes[source] - 1} & set(range(sizes[source])):
            row = places[subroot][i]
            path = steps[i] + above[source]
            proof = h("".join(x for place, run in path for j, x in enumerate(run) if j != place))
            assert (row.leaf, row.root, row.proof, row.folded, row.extra) == (leaves[source][i], root, proof, root, f"t{i}")
    assert all(r.folded == root and r.wrong != root for r in found)


def test_odd_rows(spark):
    kind = "doc_id long, source string, text string"
    digest = merkle.leaf(F.col("doc_id"), F.col("text"))
    assert merkle.manifest(spark.createDataFrame([], kind), digest).count() == 0
    (one,) = merkle.manifest(spark.createDataFrame([(None, None, None)], kind), digest).collect()
    assert one.leaf == one.subroot == one.root == h("--") and one.steps == []
    # Repeated and null ids are leaves like others, whatever order they are read in.
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", ""), (2, None, "x" * 300_000)]
    roots = {merkle.manifest(spark.createDataFrame(r, kind).repartition(n), digest).first().root
             for r, n in ((rows, 1), (rows[::-1], 3))}
    assert len(roots) == 1


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("1:a", "b"), ("1", "a1:b"), (None, "-"), ("-", None)], "x string, y string")
    assert rows.select(merkle.leaf(F.col("x"), F.col("y"))).distinct().count() == 4
