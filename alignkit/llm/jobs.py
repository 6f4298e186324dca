"""The corpus operators, each applied to its whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm import (
    exact_dedup,
    mixing,
    packed_ids,
    passages,
    prefix_bpe,
    quality,
    sentencepiece_ids,
    sharding,
    simhash,
    vector_search,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents on eight shards in two regions, and where a ninth shard would take them."""
    tree = sharding.even_tree(8)
    return sharding.assign_shards(table(spark, data_dir, "documents"), tree, sharding.with_new_region(tree))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged capture index of archives written from all pages."""
    archives = warc.write_archives(warc.plan_records(table(spark, data_dir, "pages")))
    return warc.merge_runs(warc.read_runs(archives))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of all with its text."""
    return exact_dedup.mark_duplicates(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and component of near-duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents mixed so that large sources are thinned and small ones repeated.  The number of the
    `copy` and the source's `rate` replace columns of these names."""
    docs = table(spark, data_dir, "documents").drop("copy", "rate")
    sizes = mixing.source_sizes(docs)
    rates = mixing.source_rates(sizes, mixing.tempered_weights(sizes))
    return mixing.mix(docs, rates).select("row.*", "copy", "rate")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in files of packed token ids, read back from them."""
    files = packed_ids.write_ids(table(spark, data_dir, "documents"),
                                 packed_ids.default_tokenizer("byte_bpe_50k.json"), end_id=2)
    return packed_ids.read_ids(files)


def sentencepiece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    model = packed_ids.default_tokenizer("piece_bpe_32k.model")
    decoded = sentencepiece_ids.decode_documents(sentencepiece_ids.encode_documents(docs, model), model)
    return decoded.select("row.doc_id", "token_ids", "n_tokens", "parity",
                          (F.xxhash64("text") == F.col("row.hash")).alias("round_trip"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best others for every fiftieth vector."""
    return vector_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def learnable(doc_id: str = "doc_id"):
    """Two thirds of the documents; the others are held out to measure the classifier."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.fit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), learnable())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learnt from the labels."""
    scores = quality.score(table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scores.select("doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def bpe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's ids under a lower-casing BPE vocabulary, and of the text they decode to."""
    file = packed_ids.default_tokenizer("word_bpe_49k.json")
    encoded = prefix_bpe.encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), file)
    return prefix_bpe.decode_documents(encoded, file).select(
        "row.doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
