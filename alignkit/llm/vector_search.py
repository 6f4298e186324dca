"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are compared as whole numbers (each component times a scale, rounded down), so
scores are exact.  The vectors are dealt into blocks.  In a block each dimension has a list
of its rows sorted by value.  A query reads all lists from their favourable ends, scores the
rows it meets, and stops as soon as no unread row can reach its k-th best score: an unread
row scores at most what the last values read would give together.

Vectors that are null or hold a null, NaN or infinite component take no part.  Vectors are
compared with those of their own length.  Rows with the query's id are not its neighbours.
Of queries that share an id, one counts.  Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 2048
FIRST_DEPTH = 32


class SortedLists:
    """The rows of a block in ascending order of every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        exact = np.abs(vectors).max(initial=0) ** 2 * vectors.shape[1] < 2 ** 53
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64 if exact else np.int64)
        self.rows = np.argsort(self.vectors, axis=0, kind="stable").T

    def top(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best (id, score) for a query whose own id doesn't count."""
        query = query.astype(self.vectors.dtype)
        used = np.flatnonzero(query)
        count = len(self.ids)
        seen = np.zeros(count, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        depth, until = 0, FIRST_DEPTH if len(used) else 0
        while depth < count:
            until = min(until, count) or count
            if until * len(used) >= 4 * count or not len(used):
                until = count  # the lists' next parts name nearly every row
                new = np.flatnonzero(~seen)
            else:
                low, high = self.rows[used, depth:until], self.rows[used, count - until:count - depth]
                met = np.zeros(count, bool)
                met[np.where(query[used, None] > 0, high, low)] = True
                new = np.flatnonzero(met & ~seen)
            seen[new] = True
            new = new[self.ids[new] != own]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ query])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            if until < count:
                ends = np.where(query[used] > 0, self.rows[used, count - until], self.rows[used, until - 1])
                if len(rows) == k and scores[-1] > self.vectors[ends, used] @ query[used]:
                    break
            depth, until = until, until * 2
        return [(int(self.ids[r]), int(s)) for r, s in zip(rows, scores, strict=True)]


def _usable(vector: Column) -> Column:
    def value(x: Column) -> Column:
        return x.cast("double")

    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """For each row for which `queries` holds, its k best others: query_id, rank, vec_id, score."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    asked = (rows.where(queries).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
             .groupBy("id").agg(F.min("vector").alias("vector")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    blocks, query_blocks = rows.count() // VECTORS_PER_BLOCK + 1, asked.count() // QUERIES_PER_BLOCK + 1

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return table.select("id", "vector", F.size("vector").alias("length"),
                            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    keys = ["length", "block", "query_block"]
    left = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys)
    right = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys)

    def matrix(table: pa.Table) -> np.ndarray:
        values = table.column("vector").combine_chunks()
        return values.flatten().to_numpy().reshape(len(values), -1)

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and rows.num_rows:
            lists = SortedLists(rows.column("id").to_numpy(), matrix(rows))
            found = [(query_id, *hit) for query_id, query in zip(asked.column("id").to_pylist(), matrix(asked), strict=True)
                     for hit in lists.top(query, query_id, k)]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
