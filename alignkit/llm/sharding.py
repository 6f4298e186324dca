"""Placement of rows by a hierarchical weighted hash tree.

A cluster is a tree of regions, racks and shards.  A row descends from the root: at each
level every child draws a number from the row's key and the child's name, scaled by the
child's weight, and the smallest draw wins.  A child's draws depend on nothing but its own
name and weight, so when a weight changes, rows move only into or out of that subtree, and
a new region takes rows without moving any between the old ones.

A null key is a key like any other.  Rows with equal keys share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

# Row numbers within a shard are given bucket by bucket, so no task sees a whole shard.
BUCKETS = 1024


def even_tree(shards: int = 8, per_rack: int = 2, racks: int = 2) -> Tree:
    """Equal shards, filled region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own: only that shard gains rows."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _children(tree: Tree) -> tuple[dict[str, list[tuple[str, float]]], dict[str, int]]:
    """For each node its children with their total weights; for each leaf its shard."""
    children: dict[str, list[tuple[str, float]]] = {"": []}
    leaves: dict[str, int] = {}
    for region, racks in tree.items():
        children[region] = []
        for rack, shards in racks.items():
            path = f"{region}/{rack}"
            children[path] = [(f"{path}/{s}", float(w)) for s, w in shards.items() if w > 0]
            leaves.update({f"{path}/{s}": s for s in shards})
            if children[path]:
                children[region].append((path, sum(w for _, w in children[path])))
        if children[region]:
            children[""].append((region, sum(w for _, w in children[region])))
    if not children[""]:
        raise ValueError("the tree has no shard with a weight above 0")
    return children, leaves


def shard_of(key: Column, tree: Tree, seed: int = 0) -> Column:
    """The shard (int) of each key."""
    children, leaves = _children(tree)
    nodes = F.create_map(*(x for node, below in children.items() if below for x in (
        F.lit(node), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight"))
                               for n, w in below)))))

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"], F.lit(seed)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(nodes[node], draw))["name"]
    return F.create_map(*(F.lit(x) for leaf in leaves.items() for x in leaf))[node]


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, size (UTF-8 bytes of the text, none for null,
    plus 1), text_crc32 (null text: of no bytes), law, shard, slot (0, 1, ... without gaps
    in each shard) and grown_shard (the shard under `grown`)."""
    key = F.col(id_col).alias("doc_id")
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(BUCKETS)).cast("int")
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = (docs.select(key, (F.octet_length(text).cast("long") + 1).alias("size"),
                          F.crc32(text).alias("text_crc32"))
              .withColumns({"shard": shard_of(F.col("doc_id"), tree), "bucket": bucket,
                            "grown_shard": shard_of(F.col("doc_id"), grown or tree)}))
    counts = (docs.select(key).withColumns({"shard": shard_of(F.col("doc_id"), tree), "bucket": bucket})
              .groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows")))
    before = Window.partitionBy("shard").orderBy("bucket")
    first = counts.select("shard", "bucket", (F.sum("rows").over(before) - F.col("rows")).alias("first"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("row", F.row_number().over(within) - 1)
            .join(first, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first") + F.col("row")).alias("slot"), "grown_shard"))
