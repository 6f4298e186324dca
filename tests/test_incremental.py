"""Merges, refreshes and streams end in the same table as a full rebuild, whatever
the batch split and arrival order, after reruns and after a stop."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from alignkit.operators import combine
from alignkit.plans import changes
from alignkit.plans.changelog import ChangeLog
from alignkit.sources.tables import Inputs
from compare import assert_same_rows

KEY = ["facility_uid", "de_uid", "coc_uid", "period"]


def _split_raw_values(data_dir: str, out_dir: str, parts: int, seed: int) -> list[str]:
    """Write the raw value rows shuffled into ``parts`` files; returns their paths."""
    table = pq.read_table(os.path.join(data_dir, "indicator_values.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(out_dir, f"indicator_values-{i:02d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _expected_clean(spark, data_dir):
    return combine.clean_values(Inputs(spark, data_dir)).toPandas()


def test_a_long_log_is_compacted_and_reads_what_follows_the_snapshot_only(spark, scratch_dir):
    log = ChangeLog(spark, os.path.join(scratch_dir, "log"), "key int, value int")

    def latest(entries):
        return entries.groupBy("key").agg(F.max("value").alias("value"))

    compacted = []
    for i in range(10):
        log.append(spark.createDataFrame([(i % 2, i)], "key int, value int"), f"b{i}")
        if log.compact_when_due(latest, least_batches=3):
            compacted.append(i)
        assert not log.compact_when_due(latest, least_batches=3)
    assert compacted == [2, 5, 9]  # three batches are enough at first, then half as many as before
    assert {(r.key, r.value) for r in log.entries().collect()} == {(0, 8), (1, 9)}
    log.append(spark.createDataFrame([(0, 10)], "key int, value int"), "b10")
    assert log.entries().count() == 3


def test_merge_rerun_and_resume_after_stop(spark, sf0001, scratch_dir):
    inputs = Inputs(spark, sf0001)
    log = changes.value_log(spark, os.path.join(scratch_dir, "log"))
    older, newer = changes.split_at(inputs.indicator_values, changes.DEFAULT_CUTOFF)
    assert log.append(changes.value_log_entries(older, inputs), "base", kind="snapshot")
    # A stopped merge: data written, no commit record.  Readers must not see it.
    (changes.value_log_entries(newer, inputs)
     .withColumn("batch_id", F.lit("b1")).withColumn("attempt", F.lit("stopped"))
     .write.mode("append").partitionBy("batch_id", "attempt", "period")
     .parquet(log.data_path))
    before = changes.resolve_values(log).count()
    assert before == changes.resolve_values(changes.value_log(spark, log.root)).count()
    assert changes.merge_values(log, newer, inputs, "b1")        # resumes
    assert not changes.merge_values(log, newer, inputs, "b1")    # rerun: no-op
    result = changes.resolve_values(log)
    assert result.groupBy(*KEY).count().filter("count > 1").count() == 0
    assert_same_rows(result, _expected_clean(spark, sf0001), KEY)
    # Compaction keeps the table and hides older batches.
    assert changes.compact_values(log, "compact-1")
    assert_same_rows(changes.resolve_values(log), _expected_clean(spark, sf0001), KEY)


def test_a_log_of_one_batch_is_read_without_a_shuffle(spark, sf0001, scratch_dir):
    inputs = Inputs(spark, sf0001)
    twice = (inputs.with_table("facilities", inputs.facilities.union(inputs.facilities))
             .with_table("data_elements", inputs.data_elements.union(inputs.data_elements)))
    log = changes.value_log(spark, os.path.join(scratch_dir, "log"))
    changes.merge_values(log, inputs.indicator_values, twice, "all")
    found = changes.resolve_values(log)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    assert_same_rows(found, _expected_clean(spark, sf0001), KEY)


def test_refresh_rerun_is_a_no_op_and_equals_full_build(spark, sf0001, scratch_dir):
    inputs = Inputs(spark, sf0001)
    log_dir = os.path.join(scratch_dir, "facts")
    first = changes.refresh_combined_incremental(spark, sf0001, log_dir=log_dir)
    n_commits = ChangeLog(spark, log_dir, changes.FACT_LOG).commits().count()
    again = changes.refresh_combined_incremental(spark, sf0001, log_dir=log_dir)
    assert ChangeLog(spark, log_dir, changes.FACT_LOG).commits().count() == n_commits
    full = combine.combined_data(inputs).select(*changes.REFRESH_COLUMNS).toPandas()
    key = ["facility_uid", "indicator", "period"]
    assert_same_rows(first, full, key)
    assert_same_rows(again, full, key)
