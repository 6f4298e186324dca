"""Exact deduplication: rows are grouped by a 128-bit content hash and, inside a hash,
by the text itself, so that different texts with one hash stay apart.  The row with the
smallest id of each text stays.

Texts are equal when they differ only in white space (each run of blanks, tabs and line
ends counts as one space).  A null text is the empty text.  A null id is larger than any
other.  Of rows that repeat both id and text, one stays.  Extra columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Every run of white space but the single blank, which stays as it is.
UNEVEN_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _groups(texts: DataFrame) -> DataFrame:
    """One row per text of (id, hash, content).  Copies meet in the tasks that read
    them before anything is shuffled, so a text with very many copies is a few rows."""
    return (texts.groupBy("hash", "content")
            .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .select("hash", F.sha2("content", 256).alias("sha256"), "keep_id", "group_size"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id (the id that stays), group_size (rows
    with this text), kept, text_sha256 (of the normalised text)."""
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"))
    texts = texts.withColumn("hash", hash_of(F.col("content")))
    repeats = Window.partitionBy("id", "hash", "sha256").orderBy(F.lit(1))
    rows = (texts.select("id", "hash", F.sha2("content", 256).alias("sha256"))
            .withColumn("repeat", F.row_number().over(repeats)))
    return rows.join(_groups(texts), ["hash", "sha256"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns."""
    texts = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        normalised(F.col(text_col)).alias("content"))
    texts = texts.withColumn("hash", content_hash(F.col("content")))
    key = F.struct("id", "sha256").alias("key")
    keep = _groups(texts).select(F.col("keep_id").alias("id"), "sha256").select(key)
    rows = texts.select("row", "id", F.sha2("content", 256).alias("sha256")).select("row", key)
    return rows.join(keep, "key").dropDuplicates(["key"]).select("row.*")
