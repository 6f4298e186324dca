"""Passages that repeat across documents, word for word or with small edits.

1. Seeds: of every WINDOW successive runs of WORDS words, the one with the smallest hash.
   Two texts that share WINDOW + WORDS - 1 words in a row share a seed.  A seed that a text
   repeats is also told apart by number, so that the first repeats match the first, the
   second the second, and texts that repeat a few words over and over can be chained.
2. Each occurrence of a seed is joined to an earlier one (in order of document id): to the
   first in its task's part of the documents, and that one to the first of all.  A seed that
   very many documents share thus costs each of them one row.
3. The matches of two documents are chained: the best series that ascends in both, where
   every match adds to the score and every word between matches takes from it.  A Fenwick
   tree gives the best earlier end for each match.
4. The words of a chain are aligned, and the passage stays if it is long and alike enough.

A passage whose seeds first occurred in different documents would have no such chain.  So where two
near seeds are joined to different documents, both are also joined to the first that has the two.

Words are divided by ASCII white space and compared exactly.  Null and short texts have no
passages.  Rows without an id take no part.  Repeats within one document don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alignkit.llm.files import free_disk, written

WORDS = 5
WINDOW = 10
REACH = WINDOW + WORDS  # an unedited passage begins and ends this near to a seed
AROUND = 2 * REACH  # words kept on either side of a seed for the alignment
PART_SEEDS = 2_000_000
MATCH_GAIN = 10.0
WORD_COST = 0.125  # per word between two matches, in each text
WIDEST_GAP = 2 * REACH

PLACE = ["doc_id", "word"]  # a seed's first word
EARLIER = [f"source_{c}" for c in PLACE]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


class Powers:
    """Powers of a number modulo 2**64, as many as the longest text needed so far."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        if len(self.values) < count:
            factors = np.full(2 * count, self.base, np.uint64)
            factors[0] = 1
            self.values = np.cumprod(factors, dtype=np.uint64)
        return self.values[:count]


_POWERS, _INVERSES = Powers(_BASE), Powers(_INVERSE)


def seeds(text: str | None) -> np.ndarray:
    """Rows of (hash, first word)."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _WHITE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    count = len(starts) - WORDS + 1
    if count < 1:
        return np.zeros((0, 2), np.int64)
    # A word's hash is the polynomial of its bytes, from the running sums of the whole text's.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _POWERS.upto(len(data)), dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * _INVERSES.upto(len(data))[starts])
    runs = np.zeros(count, np.uint64)
    for i in range(WORDS):
        runs = runs * _BASE + words[i:i + count]
    runs = _mixed(runs)
    window = min(WINDOW, count)
    least = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(axis=1)
    chosen = np.unique(least + np.arange(len(least)))
    # Of one seed after another, as words repeated over and over give, one in WINDOW is enough.
    new = np.concatenate([[True], (runs[chosen[1:]] != runs[chosen[:-1]]) | (np.diff(chosen) >= WINDOW)])
    chosen = chosen[(chosen - chosen[new][np.cumsum(new) - 1]) % WINDOW == 0]
    hashes = runs[chosen]
    order = np.argsort(hashes, kind="stable")
    other = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    repeat = np.zeros(len(chosen), np.uint64)
    repeat[order] = np.arange(len(order)) - np.flatnonzero(other)[np.cumsum(other) - 1]
    again = np.flatnonzero(repeat)
    hashes = np.concatenate([hashes, _mixed(hashes[again] + repeat[again] * _BASE)])
    chosen = np.concatenate([chosen, chosen[again]])
    return np.stack([hashes.view(np.int64), chosen], axis=1)


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every occurrence of a seed, with the first in this part of the documents if another has that."""
    def joined(found: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(found)  # hash, then PLACE
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        new = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        columns = [pa.array(rows[:, i]) for i in range(3)]
        columns += [pa.array(first[:, i], mask=first[:, 1] == rows[:, 1]) for i in (1, 2)]
        return pa.RecordBatch.from_arrays(columns, ["seed", *PLACE, *EARLIER])

    found, held = [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            own = seeds(text.as_py())
            found.append(np.insert(own, 1, doc_id.as_py(), axis=1))
            held += len(own)
            if held >= PART_SEEDS:
                yield joined(found)
                found, held = [], 0
    if held:
        yield joined(found)


def matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Occurrences of seeds, each with an earlier one in another document."""
    kind = ", ".join(f"`{c}` long" for c in ["seed", *PLACE, *EARLIER])
    rows = written(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
                   .mapInArrow(_seed_rows, kind), "seeds")
    near = rows.where(F.col("source_doc_id").isNotNull())
    inorder = Window.partitionBy("seed").orderBy("doc_id", "word")
    first = F.first(F.struct(*PLACE)).over(inorder)
    far = (rows.where(F.col("source_doc_id").isNull()).select("seed", *PLACE, first.alias("first"))
           .select("seed", *PLACE, *(F.col(f"first.{c}").alias(e) for c, e in zip(PLACE, EARLIER, strict=True))))
    return near.union(far).where("doc_id != source_doc_id")


def near_pairs(places: DataFrame) -> DataFrame:
    """Any two shared seeds of a document that begin within WIDEST_GAP words, but for those matched
    with one other document: pair, doc_id, and whether they are matched with two."""
    ahead = Window.partitionBy("doc_id").orderBy("word").rangeBetween(1, WIDEST_GAP)
    near = F.filter(F.collect_list(F.struct("seed", "source")).over(ahead), lambda x: F.coalesce(x["source"] != F.col("source"), F.lit(True)))
    return (places.withColumn("near", near).withColumn("next", F.explode("near"))
            .select(F.xxhash64("seed", "next.seed").alias("pair"), "doc_id", F.coalesce(F.col("source") != F.col("next.source"), F.lit(False)).alias("apart")))


def bridges(links: DataFrame) -> DataFrame:
    """Matches across the words where a document goes over from one source to another: if two near
    seeds are matched with different documents, it is matched with the first document that has both."""
    here = links.select("seed", *PLACE, F.col("source_doc_id").alias("source"))
    there = links.select("seed", *[F.col(e).alias(c) for c, e in zip(PLACE, EARLIER, strict=True)], F.lit(None).cast("long").alias("source"))
    places = written(here.union(there.distinct()).groupBy("seed", *PLACE).agg(F.max("source").alias("source")), "places")
    free_disk(links.sparkSession)
    pairs = written(near_pairs(places), "near-pairs")
    free_disk(links.sparkSession)
    first = pairs.groupBy("pair").agg(F.min("doc_id").alias("source_doc_id"), F.max("apart").alias("open")).where("open").drop("open")
    met = pairs.where("apart").join(first, "pair").where("doc_id != source_doc_id").select("doc_id", "source_doc_id").distinct()
    met = written(met, "bridged")
    free_disk(links.sparkSession)
    # Repeats of a seed in one text are seeds of their own, so its first place is enough.
    once = places.groupBy("seed", "doc_id").agg(F.min("word").alias("word"))
    source = once.select("seed", F.col("doc_id").alias("source_doc_id"), F.col("word").alias("source_word"))
    return met.join(once, "doc_id").join(source, ["seed", "source_doc_id"]).select(*PLACE, *EARLIER)


class FenwickMax:
    """The greatest value, and its item, among the places up to a given one."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: float, item: int) -> None:
        while place < len(self.best):
            if value > self.best[place][0]:
                self.best[place] = (value, item)
            place += place & -place

    def upto(self, place: int) -> tuple[float, int]:
        found = (float("-inf"), -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(here: np.ndarray, there: np.ndarray) -> list[list[int]]:
    """Disjoint series of matches, ascending in both texts, the best first.  The gap cost
    is a sum over both ends of a gap, so the tree holds each score with its own end's part."""
    order = np.lexsort((-there, here)).tolist()
    places = np.unique(there, return_inverse=True)[1] + 1
    tree, scores, before = FenwickMax(int(places.max())), {}, {}
    x, y, at = here.tolist(), there.tolist(), places.tolist()
    for i in order:
        cost = WORD_COST * (x[i] + y[i])
        value, previous = tree.upto(at[i] - 1)
        scores[i], before[i] = MATCH_GAIN, -1
        if previous >= 0 and value - cost > 0:
            scores[i], before[i] = MATCH_GAIN + value - cost, previous
        tree.put(at[i], scores[i] + cost, i)
    found, used = [], set()
    for end in sorted(order, key=lambda i: -scores[i]):
        chain = []
        while end >= 0 and end not in used:
            if chain and max(x[chain[-1]] - x[end], y[chain[-1]] - y[end]) > WIDEST_GAP:
                found.append(chain[::-1])
                chain = []
            chain.append(end)
            used.add(end)
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def _chained(least_words: int):
    names = [*PLACE, *EARLIER]
    result = ["doc_id", "word", "span", "source_doc_id", "source_word", "source_span"]

    def groups(rows: np.ndarray) -> pa.RecordBatch:
        """`rows` holds whole groups of one pair of documents, in order of the first's words."""
        cuts = np.flatnonzero(np.any(rows[1:, [0, 2]] != rows[:-1, [0, 2]], axis=1)) + 1
        starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(rows)]])
        reach = rows[stops - 1, 1] - rows[starts, 1] + WORDS + 2 * REACH
        found = []
        for start, stop in zip(starts[reach >= least_words].tolist(), stops[reach >= least_words].tolist(), strict=True):
            own = rows[start:stop]
            for chain in chains(own[:, 1], own[:, 3]):
                a, z = own[chain[0]], own[chain[-1]]
                span, source_span = z[1] - a[1] + WORDS, z[3] - a[3] + WORDS
                if max(span, source_span) + 2 * REACH >= least_words:
                    found.append((a[0], a[1], span, a[2], a[3], source_span))
        table = np.array(found, np.int64).reshape(-1, len(result))
        return pa.RecordBatch.from_arrays([pa.array(table[:, i]) for i in range(len(result))], result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, len(names)), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            last = len(rows) and int(np.argmax(np.all(rows[:, [0, 2]] == rows[-1, [0, 2]], axis=1)))
            if last:
                yield groups(rows[:last])
            rest = rows[last:]
        if len(rest):
            yield groups(rest)

    return run, ", ".join(f"`{c}` long" for c in result)


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence; a whole number holds a row of its table."""
    if a == b:
        return len(a)
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        hits = row & places.get(word, 0)
        row = (row + hits | row - hits) & full
    return len(a) - row.bit_count()


def equal_ahead(a: list[bytes], b: list[bytes]) -> int:
    """How many words a passage goes on: past single edits, up to where equal words no
    longer outweigh them."""
    best = score = length = 0
    for i, (x, y) in enumerate(zip(a, b, strict=False), 1):
        score += 1 if x == y else -3
        if score > best:
            best, length = score, i
        elif score < best - 6:
            break
    return length


def align(a: list[bytes], b: list[bytes], at: tuple[int, int], spans: tuple[int, int]) -> tuple[int, int, int, int, float]:
    """Where a passage begins in a and b, its words in each, and how alike they are.  `at` and
    `spans` give the chain, which is extended at both ends."""
    (i, j), (m, n) = at, (at[0] + spans[0], at[1] + spans[1])
    before, after = equal_ahead(a[:i][::-1], b[:j][::-1]), equal_ahead(a[m:], b[n:])
    i, j, m, n = i - before, j - before, m + after, n + after
    return i, j, m - i, n - j, common_words(a[i:m], b[j:n]) / max(m - i, n - j, 1)


def chained(links: DataFrame, least_words: int) -> DataFrame:
    """The chains of the matches of any two documents."""
    run, kind = _chained(least_words)
    return written(links.repartition("doc_id", "source_doc_id")
                   .sortWithinPartitions("doc_id", "source_doc_id", "word", "source_word").mapInArrow(run, kind), "chains")


def compared(pairs: DataFrame, texts: DataFrame, least_words: int, least_similarity: float) -> DataFrame:
    """The passages among chains; `texts` has (id, text)."""

    def with_text(rows: DataFrame, side: str) -> DataFrame:
        first = F.greatest(F.col(f"{side}word") - AROUND, F.lit(0))
        length = F.col(f"{side}word") - first + F.col(f"{side}span") + AROUND
        # A text that begins with a blank has an empty first part.  What follows the passage isn't divided.
        skipped = first + F.substring("text", 1, 1).rlike(r"[\x20\x09-\x0D]").cast("int")
        words = F.split("text", r"[\x20\x09-\x0D]+", (skipped + length + 1).cast("int"))
        around = F.array_join(F.slice(words, (skipped + 1).cast("int"), length.cast("int")), " ")
        return rows.join(texts, rows[f"{side}doc_id"] == texts["id"]).withColumn(f"{side}around", around).drop("id", "text")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                at = min(r["word"], AROUND), min(r["source_word"], AROUND)
                i, j, words, source_words, alike = align(
                    r["around"].encode().split(), r["source_around"].encode().split(), at, (r["span"], r["source_span"]))
                if min(words, source_words) >= least_words and alike >= least_similarity:
                    found.append({"doc_id": r["doc_id"], "start": r["word"] - at[0] + i, "words": words,
                                  "source_doc_id": r["source_doc_id"], "source_start": r["source_word"] - at[1] + j,
                                  "source_words": source_words, "similarity": alike})
            yield pa.RecordBatch.from_pylist(found, schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    result = "doc_id long, start long, words long, source_doc_id long, source_start long, source_words long, similarity double"
    schema = to_arrow_schema(StructType.fromDDL(result))
    return with_text(with_text(pairs, ""), "source_").mapInArrow(aligned, result).distinct()


def repeated_passages(docs: DataFrame, least_words: int = 50, least_similarity: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage and document that isn't its first: doc_id, start (its first word,
    from 0), words, and the same of an earlier document (source_...), with their similarity."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    links = written(matches(docs, id_col, text_col), "links")
    free_disk(docs.sparkSession)
    pairs = chained(links.drop("seed").union(bridges(links)), least_words)
    free_disk(docs.sparkSession)
    found = compared(pairs, texts, least_words, least_similarity)
    place = ["doc_id", "start", "words"]
    rest = [c for c in found.columns if c not in place]
    return found.groupBy(*place).agg(F.min(F.struct(*rest)).alias("first")).select(*place, "first.*")
