"""Weights and weighted concordance at country, SNU1, SNU2 and EMR level.

For a row reported by both sources, ``similarity`` is the smaller value divided by
the larger (1 when both are 0).  A row's weight at a level is its donor value over
the donor total of the 'Both' rows of its group; the weighted concordance is
``weight * similarity``, so the concordance of a group is the donor-weighted mean
similarity.  Rows not reported by both sources get NULL weights.

Group totals are not computed with a window over the facts: a window partitioned by
(country, indicator, year) would put a whole country-year on one task.  Instead the
donor values are summed per finest group (combined map-side), the small totals are
rolled up per level, and broadcast back onto the facts.  Their size is bounded by
the fixed org-unit tree times indicators times years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alignkit.functions.columns import similarity

# Group keys of each weighting level, besides indicator and period.
LEVEL_KEYS = {
    "ou": ["ou_uid"],
    "snu1": ["ou_uid", "snu1_uid"],
    "snu2": ["ou_uid", "snu1_uid", "snu2_uid"],
    "emr": ["ou_uid", "emr_present"],
}
WEIGHT_COLUMNS = ["ou_weighting", "ou_concordance", "snu1_weighting", "snu1_concordance",
                  "snu2_weighting", "snu2_concordance", "emr_weighting", "emr_concordance"]


FINEST_KEYS = ["ou_uid", "snu1_uid", "snu2_uid", "emr_present", "indicator", "period"]


def group_totals(rows: DataFrame) -> DataFrame:
    """Donor totals of 'Both' rows of every level, per finest group.

    One aggregation over the facts (combined map-side) gives the total per finest
    group; windows over that small result give the total of each level.  Its size
    is bounded by districts x EMR flag (3) x indicators x years.
    """
    fine = (rows.filter(F.col("reported_by") == "Both")
            .groupBy(*FINEST_KEYS).agg(F.sum("pepfar").alias("_total")))
    totals = fine.select(
        *FINEST_KEYS,
        *[F.sum("_total").over(Window.partitionBy(*keys, "indicator", "period"))
          .alias(f"_{level}_total") for level, keys in LEVEL_KEYS.items()])
    # Renaming after the windows lets filters on the keys move below the windows.
    return totals.select(*[F.col(k).alias(f"_t_{k}") for k in FINEST_KEYS],
                         *[f"_{level}_total" for level in LEVEL_KEYS])


def add_weights(rows: DataFrame) -> DataFrame:
    """Add ``similarity`` and the weight/concordance pair of every level.

    ``rows`` needs facility_uid, indicator, period, reported_by, moh, pepfar,
    ou_uid, snu1_uid, snu2_uid and emr_present.
    """
    both = F.col("reported_by") == "Both"
    # Country, indicator and year are never NULL on fact rows: plain equality lets
    # Catalyst carry filters on them into the totals branch.  Saying so before the rows
    # are used twice keeps both uses alike, so the facts are built once and reused.  The
    # other keys may be NULL (a NULL EMR flag is its own group) and match NULL to NULL.
    plain = ("ou_uid", "indicator", "period")
    rows = rows.filter(" AND ".join(f"{k} IS NOT NULL" for k in plain))
    t = group_totals(rows)
    cond = [rows[k] == t[f"_t_{k}"] if k in plain else rows[k].eqNullSafe(t[f"_t_{k}"])
            for k in FINEST_KEYS]
    sim = F.when(both, similarity("moh", "pepfar"))
    out = [F.col(c) for c in rows.columns] + [sim.alias("similarity")]
    for level in LEVEL_KEYS:
        weight = F.when(both, F.try_divide(F.col("pepfar"), F.col(f"_{level}_total")))
        out += [weight.alias(f"{level}_weighting"), (weight * sim).alias(f"{level}_concordance")]
    return rows.join(F.broadcast(t), cond, "left").select(*out)


def adorn_weights(rows: DataFrame) -> DataFrame:
    """Weights table: one row per (facility, indicator, year) with all levels."""
    return add_weights(rows).select("facility_uid", "indicator", "period", "reported_by",
                                    *WEIGHT_COLUMNS)


def weight_sum_check(weighted: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per level and group with 'Both' rows: the weights must add up to one.

    One aggregation at the finest grain over the facts, then the small result is
    rolled up per level.
    """
    fine = (weighted.filter(F.col("reported_by") == "Both")
            .groupBy(*FINEST_KEYS)
            .agg(F.count(F.lit(1)).alias("_n"),
                 *[F.sum(f"{lv}_weighting").alias(f"_{lv}_sum") for lv in LEVEL_KEYS]))
    group_value = {
        "ou": F.lit(None).cast("string"),
        "snu1": F.col("snu1_uid"),
        "snu2": F.concat(F.col("snu1_uid"), F.lit("/"), F.col("snu2_uid")),
        "emr": F.col("emr_present").cast("string"),
    }
    parts = [
        fine.groupBy(*keys, "indicator", "period")
        .agg(F.sum("_n").alias("n_both"), F.sum(f"_{level}_sum").alias("weight_sum"))
        .select(F.lit(level).alias("level"), "ou_uid", "indicator", "period",
                group_value[level].alias("group_value"), "n_both", "weight_sum")
        for level, keys in LEVEL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = F.col("weight_sum").isNull() | (F.abs(F.col("weight_sum") - 1) <= tolerance)
    return out.withColumn("ok", ok)
