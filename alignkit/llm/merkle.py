"""A Merkle manifest: hash trees over the rows of a table, with a proof for every row.

Each source has a tree of its own.  Its leaves lie in ascending order of id, and while a level has
several nodes, every FANOUT successive ones are hashed to their parent.  The roots of the sources,
in order, are the leaves of one more tree, whose root stands for the whole table.

Rows are dealt into aligned blocks of BLOCK leaves.  A block hashes its own levels.  Then blocks
swap roots round by round, as in a butterfly network: in each round a block hears from those that
differ from it in one digit of its number only, and hashes the same parent as they do.  When the
rounds end, every block has all it needs for its rows' proofs, and nothing has to be sent back down.

Null ids and sources come first.  Rows with the same id are ordered by hash.  A table without rows
has no trees.  Extra columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alignkit.llm.files import written

FANOUT = 16
BLOCK = FANOUT ** 2
STEP = "struct<place int, run array<string>>"  # a row's place among the nodes of one parent


def field(value: Column) -> Column:
    """A value so that fields written one after another can't be mistaken for others."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def joint(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def using(value: Column, make: Callable[[Column], Column]) -> Column:
    """`make` of a value that is worked out once, also where functions in `make` use it often."""
    return F.element_at(F.transform(F.array(value), make), 1)


def placed(leaves: DataFrame) -> DataFrame:
    """`leaves` (tree, key, leaf, ...) with `place` in their tree and the tree's `size`.

    The rows are sorted over all tasks, so a large tree is never in one of them; a tree's first
    place in each task follows from the counts of the tasks before."""
    order = ["tree", "key", "leaf"]
    rows = written(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("at") - F.col("shift")).drop("at", "part", "shift")


def within_blocks(leaves: DataFrame) -> DataFrame:
    """One row per block: tree, block, size (of the tree), rows (its leaves), parents and root."""
    def above(level: Column, nodes: Column) -> Column:
        """The next level of the block, or the same one where the tree has a single node there."""
        return using(level, lambda own: F.when(nodes > 1, F.transform(
            F.sequence(F.lit(0), F.ceil(F.size(own) / FANOUT).cast("int") - 1),
            lambda i: joint(F.slice(own, i * FANOUT + 1, FANOUT)))).otherwise(own))

    fields = F.struct("place", *[c for c in leaves.columns if c not in ("tree", "size", "place")])
    blocks = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(fields)).alias("rows"), F.first("size").alias("size"))
    return (blocks.withColumn("parents", above(F.transform("rows", lambda r: r["leaf"]), F.col("size")))
            .withColumn("root", F.element_at(above(F.col("parents"), F.ceil(F.col("size") / FANOUT)), 1)))


def steps_within(leaves: Column, i: Column) -> Column:
    """The steps of a block's i-th leaf up to the block's root."""
    def step(level: Column, place: Column, nodes: Column) -> Column:
        first = (place - place % FANOUT + 1).cast("int")
        taken = F.struct((place % FANOUT).cast("int").alias("place"), F.slice(level, first, FANOUT).alias("run"))
        return F.when(nodes > 1, F.array(taken.cast(STEP))).otherwise(F.array().cast(f"array<{STEP}>"))

    return F.concat(step(leaves, i, F.col("size")), step(F.col("parents"), F.floor(i / FANOUT), F.ceil(F.col("size") / FANOUT)))


def exchanged(blocks: DataFrame) -> DataFrame:
    """`blocks` (tree, block, size, root) with `steps` up to the root of their tree, and that root.

    In the round of span s, blocks b with equal b % s and b // (s * FANOUT) swap what they have.
    Where the last group lacks a block, another of that group speaks for it."""
    state = blocks.select("tree", "block", F.ceil(F.col("size") / BLOCK).alias("blocks"), "root",
                          F.array().cast(f"array<{STEP}>").alias("steps"))
    most = state.agg(F.max("blocks")).first()[0] or 0
    span = 1
    while span < most:
        group, last = F.floor(F.col("block") / span), F.floor((F.col("blocks") - 1) / span)
        own, members = F.col("block") % span, F.col("blocks") - last * span
        spoken = F.when((group == last) & (last % FANOUT > 0), F.sequence(own, F.lit(span - 1), members)).otherwise(F.array(own))
        heard = state.select("tree", "blocks", F.floor(group / FANOUT).alias("parent"), F.explode(spoken).alias("lane"),
                             own.alias("own"), (group % FANOUT).cast("int").alias("place"), "root", "block", "steps")
        message = F.struct("place", "root", F.when(F.col("lane") == F.col("own"), F.struct("block", "steps")).alias("member"))
        met = (heard.groupBy("tree", "blocks", "parent", "lane").agg(F.collect_list(message).alias("met"))
               .withColumn("run", F.transform(F.array_sort(F.transform("met", lambda m: F.struct(m["place"], m["root"]))), lambda m: m["root"])))
        more = F.col("blocks") > span  # else the tree's root is reached
        state = (met.select("tree", "blocks", "run", F.explode("met").alias("one")).where("one.member is not null")
                 .select("tree", "one.member.block", "blocks", F.when(more, joint(F.col("run"))).otherwise(F.col("one.root")).alias("root"),
                         F.when(more, F.concat("one.member.steps", F.array(F.struct("one.place", "run").cast(STEP))))
                         .otherwise(F.col("one.member.steps")).alias("steps")))
        span *= FANOUT
    return state.select("tree", "block", F.col("root").alias("tree_root"), F.col("steps").alias("above"))


def proved(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of `leaves` (tree, key, leaf, ...): the same with `steps` (from leaf to root), and one row
    per tree with its root."""
    blocks = written(within_blocks(placed(leaves)), "blocks")
    tops = written(exchanged(blocks), "block-proofs")
    steps = using(F.transform("rows", lambda r: r["leaf"]), lambda nodes: F.transform(
        "rows", lambda r, i: F.struct(r.alias("row"), steps_within(nodes, i).alias("steps"))))
    rows = (blocks.join(tops, ["tree", "block"]).select("tree", "above", F.explode(steps).alias("one"))
            .select("tree", "one.row.*", F.concat("one.steps", "above").alias("steps")))
    return rows, tops.where("block = 0").select("tree", F.col("tree_root").alias("root"))


def manifest(docs: DataFrame, digest: Column, id_col: str = "doc_id", source_col: str = "source",
             extra: Column | None = None) -> DataFrame:
    """One row per row of `docs`: doc_id, leaf (its `digest`), subroot (of its source), root (of
    all) and `steps`, its proof: place and nodes of each run from the leaf up to the root.
    `extra` goes along, for example the whole row as a struct."""
    # A struct with a null equals another such struct, so a null source is a source like others.
    rows, sources = proved(docs.select(F.struct(F.col(source_col).alias("source")).alias("tree"), F.col(id_col).alias("key"),
                                       digest.alias("leaf"), (F.lit(False) if extra is None else extra).alias("extra")))
    top, whole = proved(sources.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")))
    top = top.join(whole, "tree").select(F.col("key").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("steps").alias("top"))
    return rows.join(top, "tree").select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                                         F.concat("steps", "top").alias("steps"), "extra")


def siblings_hash(steps: str = "steps") -> Column:
    """One hash for a proof: of the other nodes of each run, from the leaf to the root."""
    return joint(F.transform(steps, lambda s: F.array_join(F.filter(s["run"], lambda _, i: i != s["place"]), "")))


def folded(digest: Column, steps: str = "steps") -> Column:
    """The root that follows from a row's hash and its proof."""
    return F.aggregate(steps, digest, lambda node, s: joint(F.transform(
        s["run"], lambda other, i: F.when(i == s["place"], node).otherwise(other))))
