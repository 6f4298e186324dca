"""Near-duplicates by SimHash fingerprints, found with the general pigeonhole principle.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it.  Documents are near-duplicates when their fingerprints differ in few bits.

The 64 bits are divided into groups, each with a threshold of its own.  If the thresholds
add up to the greatest distance less the number of groups plus one, two fingerprints within
that distance are within the threshold in at least one group.  Bits that vary together are
put into one group, because the other groups then tell fingerprints apart better, and the
thresholds are allotted by dynamic programming over the expected cost: the keys written and
the candidates compared.  All of it is estimated from the bit statistics of all fingerprints.
The more there are, the fewer and wider the groups that cost least.

Lower-casing touches A to Z only; words are divided by ASCII white space.  A text with fewer
words than a shingle is one shingle; without words (or null) the fingerprint is zero, which
links like any other.  Equal fingerprints are compared once, however many rows have them, and
those near one more frequent fingerprint are not compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignkit.functions.components import connected_components
from alignkit.llm.files import written

BITS = 64
SEED = 42
KEY_COST = 20.0  # of writing and sorting one key, in comparisons of two fingerprints


def fingerprint(text: str | None, words: int = 4) -> int:
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    count = max(1, len(found) - words + 1)
    starts = [0, *(blanks[:count - 1] + 1).tolist()]
    ends = [*blanks[words - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint): the 64 bits as a signed long."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(make, f"doc_id {kind}, fingerprint long")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bits a and b set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float64)
            rows, both = rows + len(bits), both + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(BITS * BITS)]), pa.array([float(rows), *both.ravel()])],
                                         ["cell", "count"])

    cells = (distinct.select("fingerprint").mapInArrow(count, "cell long, count double")
             .groupBy("cell").agg(F.sum("count").alias("count")).collect())
    found = {r["cell"]: r["count"] for r in cells}
    return int(found.get(-1, 0)), np.array([found.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


@dataclass(frozen=True)
class Group:
    bits: tuple[int, ...]
    threshold: int  # -1: the group isn't needed


def _group_bits(likeness: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Equal groups, each grown from the free bit most like the others by what is most like it."""
    free, found = set(range(BITS)), []
    for g in range(groups):
        left = sorted(free)
        own = [max(left, key=lambda b: likeness[b, left].sum())]
        free.remove(own[0])
        while len(own) < BITS * (g + 1) // groups - BITS * g // groups:
            own.append(max(sorted(free), key=lambda b: likeness[b, own].sum()))
            free.remove(own[-1])
        found.append(tuple(sorted(own)))
    return found


def _within(mean: float, variance: float, bits: int) -> np.ndarray:
    """P(distance <= 0, 1, ...) in a group of bits, from the distance's mean and variance
    (beta-binomial, which allows for bits that vary together)."""
    p = min(max(mean / bits, 1e-6), 1 - 1e-6)
    excess = min(max(variance / (bits * p * (1 - p)) - 1, 1e-6) / max(bits - 1, 1), 0.999)
    a, b = p * (1 / excess - 1), (1 - p) * (1 / excess - 1)
    chances = np.ones(bits + 1)
    chances[0] = np.exp(np.sum(np.log(b + np.arange(bits)) - np.log(a + b + np.arange(bits))))
    for k in range(bits):
        chances[k + 1] = chances[k] * (bits - k) / (k + 1) * (a + k) / (b + bits - k - 1)
    return np.minimum(np.cumsum(chances), 1.0)


def keys_of(bits: int, threshold: int) -> int:
    """Keys that both sides write for a group: each flips up to half of the threshold."""
    return sum(comb(bits, k) for k in range((threshold + 1) // 2 + 1)) + sum(comb(bits, k) for k in range(threshold // 2 + 1))


def plan_groups(rows: int, both: np.ndarray, distance: int) -> list[Group]:
    """The groups of bits and thresholds with the least expected cost."""
    rows = max(rows, 2)
    p11 = both / rows
    p1 = np.diag(p11)
    p10 = p1[:, None] - p11
    # Of two fingerprints, how likely do they differ both in bit a and in bit b?
    differ = 2 * (p11 * (1 - p1[:, None] - p1[None] + p11) + p10 * p10.T)
    single = np.diag(differ).copy()
    covariance = differ - np.outer(single, single)
    best = (np.inf, [])
    for groups in range(1, distance + 2):
        members = _group_bits(np.abs(covariance), groups)
        costs = []
        for bits in members:
            near = _within(single[list(bits)].sum(), covariance[np.ix_(bits, bits)].sum(), len(bits))
            costs.append([0.0] + [rows * (KEY_COST * keys_of(len(bits), t) + rows * near[t] / 2)
                                  for t in range(min(distance, len(bits)) + 1)])
        # plans[s]: the cheapest thresholds of the groups so far whose sum, each plus one, is s
        plans: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for cost in costs:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for total, (spent, chosen) in plans.items():
                for t, price in enumerate(cost, start=-1):
                    if total + t + 1 <= distance + 1:
                        step[total + t + 1] = min(step.get(total + t + 1, (np.inf, ())), (spent + price, (*chosen, t)))
            plans = step
        cost, thresholds = plans.get(distance + 1, (np.inf, ()))
        best = min(best, (cost, [Group(b, t) for b, t in zip(members, thresholds, strict=False)]), key=lambda x: x[0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keys(value: Column, groups: list[Group], more: int) -> Column:
    """(group, key, few) for each group: the group's bits with up to (threshold + more) // 2 flipped,
    and whether they are also at most threshold // 2."""
    def keys(number: int, group: Group) -> Column:
        flips = [sum(1 << b for b in chosen) for k in range((group.threshold + more) // 2 + 1)
                 for chosen in combinations(group.bits, k)]
        own = value.bitwiseAND(F.lit(_signed(sum(1 << b for b in group.bits))))
        return F.transform(F.array(*(F.lit(_signed(f)).cast("long") for f in flips)),
                           lambda flip: F.struct(F.lit(number).alias("group"), own.bitwiseXOR(flip).alias("key"),
                                                 (F.bit_count(flip) <= group.threshold // 2).alias("few")))

    return F.explode(F.concat(*(keys(i, g) for i, g in enumerate(groups) if g.threshold >= 0)))


def _apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """All pairs (a, b) of different fingerprints within the distance, each perhaps repeated."""
    groups = plan_groups(*bit_statistics(distinct), distance)
    left = distinct.select(F.col("fingerprint").alias("a"), _keys(F.col("fingerprint"), groups, 1).alias("at"))
    right = distinct.select(F.col("fingerprint").alias("b"), _keys(F.col("fingerprint"), groups, 0).alias("at"))
    left, right = left.select("a", "at.group", "at.key"), right.select("b", "at.group", "at.key")
    near = (F.col("a") < F.col("b")) & (_apart(F.col("a"), F.col("b")) <= distance)
    return left.join(right, (left["group"] == right["group"]) & (left["key"] == right["key"]) & near).select("a", "b")


def shared_keys(distinct: DataFrame, groups: list[Group], distance: int) -> DataFrame:
    """The fingerprints of every key that several have: fingerprint, group, key, few and home, which is
    the fingerprint itself or one within the distance that has more rows (`distinct` says how many
    `copies` of each there are)."""
    own = F.struct("copies", "fingerprint")
    rows = distinct.select("fingerprint", own.alias("own"), _keys(F.col("fingerprint"), groups, 1).alias("at")).select("fingerprint", "own", "at.*")
    hubs = (rows.groupBy("group", "key").agg(F.max("own").alias("hub"), F.count(F.lit(1)).alias("sharing"))
            .where("sharing > 1").drop("sharing"))
    rows = written(rows.join(hubs, ["group", "key"]), "near-keys")
    near = _apart(F.col("fingerprint"), F.col("hub.fingerprint")) <= distance
    homes = rows.groupBy("fingerprint").agg(F.max(F.when(near, F.col("hub")).otherwise(F.col("own"))).alias("home"))
    return rows.select("fingerprint", "group", "key", "few").join(homes, "fingerprint")


def to_compare(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a key, but for those both at home with the key's greatest, which
    that connects."""
    most = shared.groupBy("group", "key").agg(F.max("home").alias("most"))
    placed = shared.join(most, ["group", "key"]).withColumn("inside", F.col("home") == F.col("most"))
    sides = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    left = placed.select(F.col("fingerprint").alias("a"), "group", "key", F.explode(sides).alias("inside"))
    right = placed.where("few").select(F.col("fingerprint").alias("b"), "group", "key", "inside")
    return left.join(right, ["group", "key", "inside"]).where("a < b").select("a", "b")


def connecting_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) within the distance that connect whatever `near_links` connects.  Thousands of
    near copies of one text share keys; most are compared with the text they are copies of only."""
    groups = plan_groups(*bit_statistics(distinct), distance)
    shared = written(shared_keys(distinct, groups, distance), "near-homes")
    homes = shared.select(F.col("home.fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a != b").distinct()
    return homes.union(to_compare(shared).where(_apart(F.col("a"), F.col("b")) <= distance))


def spanning_links(links: DataFrame) -> DataFrame:
    """Links that connect what `links` connect: of each task's, those that join two groups
    which its earlier ones had not joined.  Many fingerprints close to one another have
    links by the square of their number, of which this leaves about one each and task."""
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (parent := above.get(node, node)) != node:
                above[node] = above.get(parent, parent)
                node = parent
            return node

        for batch in batches:
            kept = []
            for i, (a, b) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                a, b = top(a), top(b)
                if a != b:
                    above[max(a, b)] = min(a, b)
                    kept.append(i)
            yield batch.take(pa.array(kept, pa.int64()))
            if len(above) > 2_000_000:
                above.clear()

    return links.mapInArrow(thin, links.schema)


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id that a chain of links reaches."""
    rows = written(fingerprints(docs, words, id_col, text_col), "fingerprints")
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    components = written(connected_components(spanning_links(connecting_links(classes, distance)), "a", "b"), "near-components")
    linked = (components.join(classes, components["node"] == classes["fingerprint"])
              .select("fingerprint", "component", "least"))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = linked.join(least, "component").select("fingerprint", "component_id")
    named = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """`docs` with one row of each component: that with the smallest id.  A null id is larger
    than any other.  Different texts may share an id, so rows are told apart by both."""
    key = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    found = near_duplicates(rows, words, distance, "key", "text")
    keep = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    return rows.select("row", "key").join(keep, "key").dropDuplicates(["key"]).select("row.*")
