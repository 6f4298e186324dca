"""Org-unit hierarchy: flattening to country/SNU columns and ancestor closure.

The org-unit tree above facility level is a fixed-size dimension (global root,
regions, countries, provinces, districts, wards: six levels).  Work on it is done
on that small table and broadcast; the facility table, which grows with the data,
is only ever streamed through one broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Levels of the org-unit tree that appear as columns of the fact table.
COUNTRY_LEVEL, SNU1_LEVEL, SNU2_LEVEL, SNU3_LEVEL = 3, 4, 5, 6
GLOBAL_LEVEL = 1
FLAT_LEVELS = {COUNTRY_LEVEL: "ou", SNU1_LEVEL: "snu1", SNU2_LEVEL: "snu2", SNU3_LEVEL: "snu3"}
# Ancestors kept per org unit: the root and the levels shown as columns.
UNIT_LEVELS = {GLOBAL_LEVEL: "global", **FLAT_LEVELS}

HIERARCHY_COLUMNS = ["facility_uid", "facility", "facility_level", "ou", "ou_uid", "snu1",
                     "snu1_uid", "snu2", "snu2_uid", "snu3", "snu3_uid"]


def unit_levels(org_units: DataFrame) -> DataFrame:
    """Per org unit: its ancestor-or-self at level 1 and levels 3..6 (uid and name).

    Built by as many parent hops on the small org-unit table as its deepest level
    needs, written as one SQL statement so the chain is analysed once.  Every hop joins
    the same broadcast side, so Spark broadcasts the table once and reuses it.
    """
    hops = max(1, (org_units.agg(F.max("level")).first()[0] or 1) - 1)
    joins = "\n".join(
        f"LEFT JOIN {{units}} a{i} ON a{i}.uid = a{i - 1}.parent_uid" for i in range(1, hops + 1))
    picks = []
    for level, name in UNIT_LEVELS.items():
        for part, out in (("uid", f"{name}_uid"), ("name", name)):
            cases = ", ".join(f"CASE WHEN a{i}.level = {level} THEN a{i}.{part} END"
                              for i in range(hops + 1))
            picks.append(f"coalesce({cases}) AS {out}")
    hint = "/*+ BROADCAST(" + ", ".join(f"a{i}" for i in range(1, hops + 1)) + ") */"
    query = (f"SELECT {hint} a0.uid AS unit_uid, " + ", ".join(picks)
             + "\nFROM {units} a0\n" + joins)
    units = org_units.select("uid", "name", "parent_uid", "level")
    return units.sparkSession.sql(query, units=units)


def flatten_org_hierarchy(facilities: DataFrame, org_units: DataFrame) -> DataFrame:
    """One row per facility whose parent chain reaches a country (level 3)."""
    levels = unit_levels(org_units).filter(F.col("ou_uid").isNotNull())
    fac = facilities.select(
        "facility_uid", F.col("facility_name").alias("facility"),
        F.col("level").alias("facility_level"), "parent_uid")
    # The org-unit table has a fixed size, so the broadcast is bounded.
    return (fac.join(F.broadcast(levels), fac.parent_uid == levels.unit_uid, "inner")
            .select(*HIERARCHY_COLUMNS))


def org_unit_ancestors(org_units: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every unit and facility paired with each proper ancestor and the distance.

    The closure of the small org-unit tree is computed by repeated joins until no
    new pair appears (each round is one small job).  Units that are their own ancestors
    are an error.  Facilities then take their parent at depth 1 and the parent's
    ancestors one step further, through one broadcast join.
    """
    units = org_units.select("uid", "parent_uid", "level")
    known = units.select(F.col("uid").alias("a_uid"), F.col("level").alias("a_level"))
    edges = (units.join(F.broadcast(known), units.parent_uid == known.a_uid)
             .select("uid", F.col("parent_uid").alias("ancestor_uid"),
                     F.col("a_level").alias("ancestor_level")))
    closure = edges.withColumn("depth", F.lit(1))
    frontier = closure
    while True:
        step = (frontier.alias("f")
                .join(F.broadcast(edges).alias("e"), F.col("f.ancestor_uid") == F.col("e.uid"))
                .select(F.col("f.uid"), F.col("e.ancestor_uid"), F.col("e.ancestor_level"),
                        (F.col("f.depth") + 1).alias("depth")))
        if step.isEmpty():
            break
        if not step.filter("uid = ancestor_uid").isEmpty():
            raise ValueError("the org-unit tree has a cycle")
        closure = closure.unionByName(step)
        frontier = step
    unit_rows = closure
    # Facilities: parent (depth 1) plus the parent's own ancestors.
    fac = facilities.select(F.col("facility_uid").alias("uid"), "parent_uid")
    parent_self = known.select(F.col("a_uid").alias("anc_from"),
                               F.col("a_uid").alias("ancestor_uid"),
                               F.col("a_level").alias("ancestor_level"),
                               F.lit(0).alias("base"))
    parent_up = closure.select(F.col("uid").alias("anc_from"), "ancestor_uid",
                               "ancestor_level", F.col("depth").alias("base"))
    lookup = parent_self.unionByName(parent_up)
    # lookup has (units x depth) rows of the fixed-size tree: bounded broadcast.
    fac_rows = (fac.join(F.broadcast(lookup), fac.parent_uid == lookup.anc_from)
                .select("uid", "ancestor_uid", "ancestor_level",
                        (F.col("base") + 1).alias("depth")))
    return unit_rows.unionByName(fac_rows).select(
        "uid", "ancestor_uid", F.col("ancestor_level").cast("int"), F.col("depth").cast("int"))
