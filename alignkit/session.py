"""Session settings and the shared work folder.

Jobs that write tables (the fact table, the clean value table, exports, stream
sinks) put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes a written
table with it, and ``DataFrame.checkpoint()`` uses the same place.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; all are public Spark SQL options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Parquet scans are vectorised; keep the per-task input near 128 MB.
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Joins with a side below this size (checked from statistics, and again at
    # run time by adaptive execution) are broadcast; larger sides sort-merge.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "alignkit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The same folder is registered as the context's checkpoint folder, so
    ``DataFrame.checkpoint()`` writes there too.  A session on a local master
    without the setting gets a fresh temporary folder (a single machine has no
    other shared place); on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write tables need a folder "
                "shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="alignkit-checkpoints-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/alignkit/{name}-{uuid.uuid4().hex[:12]}"
