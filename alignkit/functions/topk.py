"""Top-k per group without putting a whole group on one task.

A window partitioned by the group alone would send a hot group (say one country
holding a third of the rows) to a single task.  Rows are first ranked inside
salted sub-groups (group + hash bucket of a row id), which spreads a hot group
over many tasks; only the best ``k`` rows of each sub-group survive, and the final
ranking runs on those candidates: they contain every row among the ``k`` best of the
whole group, and their rank among the candidates equals their rank in the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alignkit.session import shared_dir


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, salt_col: str, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows with rank <= k within each group; adds ``rank_col`` (int).

    ``order`` must be total (add tie-breakers): ranks are row numbers.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (df.withColumn("_salt", salt)
                  .withColumn("_local", F.row_number().over(local))
                  .filter(F.col("_local") <= k)
                  .drop("_salt", "_local"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))


def rank_all(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
             rank_col: str = "rank") -> DataFrame:
    """Every row with its row number (int) in its group, in a total ``order``.

    The rows are dealt by range of group and order, numbered inside each range, and
    raised by the group's rows in earlier ranges, so a large group is spread over many
    tasks.  The ranges are written to the checkpoint folder, which keeps them fixed.
    """
    shared_dir(df.sparkSession)
    dealt = (df.repartitionByRange(*group_cols, *order)
             .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*group_cols).orderBy("_range")
    sizes = dealt.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select(*group_cols, "_range", (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"))
    within = Window.partitionBy(*group_cols, "_range").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(within)).join(before, [*group_cols, "_range"])
            .withColumn(rank_col, (F.col("_before") + F.col("_place")).cast("int"))
            .drop("_range", "_rows", "_before", "_place"))
