"""Files that tasks write to and read from the session's shared folder."""

from __future__ import annotations

import gc
import os
import uuid
from contextlib import contextmanager

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from alignkit.session import new_output_dir
from alignkit.sources.tables import filesystem


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back: what follows neither
    recomputes it nor depends on the executors that made it."""
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attempt_name(folder: str, suffix: str) -> str:
    """A file name of this task attempt alone.  Readers take the names that the
    successful attempts returned, so what a lost executor left is never read."""
    task = TaskContext.get()
    part = task.partitionId() if task else 0
    return f"{folder}/part-{part:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def free_disk(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.  It does so for plans that the
    driver's memory no longer holds, which by itself it may find out half an hour later."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def new_file(uri: str):
    """A binary stream to a new file, its folder made where needed."""
    system, path = filesystem(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        yield out
