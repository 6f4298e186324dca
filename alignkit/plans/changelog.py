"""An append-only table of batches with commit records, for restartable jobs.

Jobs that change a written table over time (merging newer raw values, replacing
recomputed groups of the fact table, stream sinks) never rewrite or delete files.
Each batch is appended under its own ``batch_id`` and a fresh ``attempt`` folder;
once the data is written, one commit row (batch id, attempt, sequence number,
kind) is appended to the commit table.  Readers only see committed attempts, so:

* rerunning a committed batch is a no-op (the batch id is already committed);
* a job stopped in the middle leaves an uncommitted attempt that readers ignore,
  and the rerun writes a new attempt;
* a ``snapshot`` batch holds the whole table and hides every earlier batch, which
  is how the table is compacted (``compact_when_due``).

How entries of several batches combine into the current table (latest revision
per key, latest batch per group, ...) is decided by the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit import schemas
from alignkit.sources.tables import is_missing

COMMITS = "batch_id string, attempt string, seq bigint, kind string"


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str, ddl: str,
                 partition_by: tuple[str, ...] = ()):
        """``partition_by``: columns of ``ddl`` the data is also partitioned by
        (inside each batch), so readers filtering on them skip whole folders."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.ddl = ddl
        self.partition_by = tuple(partition_by)
        self.data_path = f"{self.root}/data"
        self.commits_path = f"{self.root}/commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(schemas.struct(COMMITS)).parquet(self.commits_path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schemas.struct(COMMITS))

    def is_committed(self, batch_id: str) -> bool:
        return not self.commits().filter(F.col("batch_id") == batch_id).isEmpty()

    def append(self, df: DataFrame, batch_id: str, kind: str = "delta") -> bool:
        """Append ``df`` as batch ``batch_id``; returns False when it was committed
        before (nothing is written then)."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        (df.select(*schemas.column_names(self.ddl))
         .withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("batch_id", "attempt", *self.partition_by)
         .parquet(self.data_path))
        seq = self.commits().agg(F.max("seq")).first()[0]
        seq = 0 if seq is None else seq + 1
        record = self.spark.createDataFrame([(batch_id, attempt, seq, kind)],
                                            schemas.struct(COMMITS))
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return True

    def compact_when_due(self, current: Callable[[DataFrame], DataFrame],
                         least_batches: int = 20) -> bool:
        """Write a snapshot of what ``current`` makes of the entries once enough batches follow
        the latest one: ``least_batches``, and half as many as there were before it, so that a
        row is rewritten a few times only, however long the log lives."""
        last, snapshot = self.commits().agg(
            F.max("seq"), F.max(F.when(F.col("kind") == "snapshot", F.col("seq")))).first()
        before = -1 if snapshot is None else snapshot
        if last is None or last - before < max(least_batches, before / 2):
            return False
        return self.append(current(self.entries()), f"snapshot-after-{last}", kind="snapshot")

    def commits_in_use(self) -> DataFrame:
        """Commits since the latest snapshot."""
        commits = self.commits()
        last_snapshot = (commits.filter(F.col("kind") == "snapshot")
                         .agg(F.max("seq")).first()[0])
        return commits if last_snapshot is None else commits.filter(F.col("seq") >= last_snapshot)

    def entries(self) -> DataFrame:
        """Committed rows since the latest snapshot, with their batch ``seq``."""
        commits = self.commits_in_use()
        schema = schemas.struct(self.ddl + ", batch_id string, attempt string")
        try:
            data = self.spark.read.schema(schema).parquet(self.data_path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            data = self.spark.createDataFrame([], schema)
        # The commit table has one row per batch: a bounded broadcast.
        return (data.join(F.broadcast(commits.select("batch_id", "attempt", "seq")),
                          ["batch_id", "attempt"])
                .drop("batch_id", "attempt"))
