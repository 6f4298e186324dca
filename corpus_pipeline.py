"""A training corpus from raw documents, stage by stage.

Each stage reads what the one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alignkit.llm import exact_dedup, jobs, mixing, packed_ids, quality, sentencepiece_ids, simhash
from alignkit.llm.files import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, jobs.quality_model(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Large sources thinned, small ones repeated, in random order."""
    sizes = mixing.source_sizes(docs)
    return mixing.mix(docs, mixing.source_rates(sizes, mixing.tempered_weights(sizes))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document of the mixture, `token_ids` and their number `n_tokens`, which
    replace columns of these names."""
    model = packed_ids.default_tokenizer("piece_bpe_32k.model")
    return sentencepiece_ids.encode_documents(docs.drop("token_ids", "n_tokens"), model).select("row.*", "token_ids", "n_tokens")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents of a data folder to token ids."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
