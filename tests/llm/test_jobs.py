"""The corpus jobs and the pipeline over small folders of tables that the tests write."""

from __future__ import annotations

import os
import random
import zlib

import pytest

import corpus_pipeline
from alignkit.llm import jobs
from alignkit.llm.files import written

#: Columns named like those that the jobs add.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, token_ids string, n_tokens string, copy string, rate string"


def good_text(own: random.Random) -> str:
    words = "the river carries water from quiet hills to towns where people read and write letters".split()
    return ". ".join(" ".join(own.choice(words) for _ in range(12)).capitalize() for _ in range(own.randint(6, 12)))


def bad_text(own: random.Random) -> str:
    return " ".join(own.choice(["CLICK", "$$$", "win!!", "free", "http://x.example/q", "###"]) + str(own.randint(0, 9))
                    for _ in range(own.randint(60, 120)))


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    """Invented documents of two kinds, half of them labelled, with copies and odd rows."""
    own = random.Random(4)
    texts = [good_text(own) if i % 3 else bad_text(own) for i in range(240)]
    texts[200:210] = [texts[1]] * 10
    texts[210:215] = [texts[2] + f" {i}" for i in range(5)]
    rows = [(i, t, "en", "common" if i % 4 else "rare", len(t), *"wxyz") for i, t in enumerate(texts)]
    rows += [(300, None, None, None, None, *"wxyz"), (301, "", "en", "common", 0, *"wxyz")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i in range(0, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_quality_is_right_on_held_out_documents(spark, folder):
    found = jobs.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == [*range(240), 300, 301]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    tested = [r for r in found if r.held_out and r.doc_id < 200]
    right = sum(r.predicted == int(r.doc_id % 3 > 0) for r in tested)
    assert right >= 0.95 * len(tested) > 30


def test_pipeline_stages_keep_what_they_should(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs, kept = jobs.table(spark, folder, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), "stage")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        if len(kept) < len(corpus_pipeline.STAGES):
            assert docs.columns == columns, name
    good, single, distinct, mixed, encoded = kept
    clean = {i for i in range(200) if i % 3}
    assert len(clean & set(good)) >= 0.95 * len(clean)
    assert len(set(good) & {i for i in range(200) if i % 3 == 0}) <= 3
    assert len(single) == len(set(single)) and not set(single) & set(range(200, 210)) - {200}
    assert set(distinct) <= set(single) and len(set(distinct) & {2, *range(210, 215)}) == 1
    assert set(mixed) <= set(distinct) and sorted(encoded) == sorted(mixed)


def test_pipeline_of_an_empty_table(spark, folder, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = jobs.table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    assert docs.count() == 0


@pytest.mark.parametrize("job", [jobs.shard_documents, jobs.mix_documents, jobs.exact_duplicates, jobs.near_duplicates])
def test_jobs_take_columns_named_like_their_own(spark, folder, job):
    found = written(job(spark, folder), "result")
    assert found.count() > 0 and len(set(found.columns)) == len(found.columns)
