"""Estimate the ministry value of rows reported only by the donor program.

A ratio model: the ministry value is the donor value times the median
ministry/donor ratio learned from rows reported by both sources, taken from the
most specific level that has enough support:

1. the facility itself for the same indicator (all its years reported by both),
2. its district (SNU2), indicator and year,
3. its country, indicator and year,
4. the indicator and year across all countries.

Every ratio is an aggregation (sketches combine map-side); the facility table of ratios
grows with the data and is joined by key, the other three are bounded by the
org-unit tree times indicators times years and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = [
    ("facility", ["facility_uid", "indicator"]),
    ("snu2", ["ou_uid", "snu1_uid", "snu2_uid", "indicator", "period"]),
    ("country", ["ou_uid", "indicator", "period"]),
    ("indicator", ["indicator", "period"]),
]


def fit_ratios(train: DataFrame, min_support: int = 3,
               facility_support: int = 2) -> dict[str, DataFrame]:
    """Median ministry/donor ratio per level from rows that have both values and a
    positive donor value.

    The median keeps a few wildly wrong reports (a value a thousand times too
    large) from moving the estimate; it is computed with ``percentile_approx``,
    whose summaries merge map-side, so a very large group costs one sketch.
    """
    both = train.filter(F.col("moh").isNotNull() & (F.col("pepfar") > 0))
    ratio = F.col("moh") / F.col("pepfar")
    out = {}
    for level, keys in LEVELS:
        need = facility_support if level == "facility" else min_support
        out[level] = (both.groupBy(*keys)
                      .agg(F.percentile_approx(ratio, 0.5, 10_000).alias(f"{level}_ratio"),
                           F.count(F.lit(1)).alias(f"{level}_n"))
                      .filter(F.col(f"{level}_n") >= need))
    return out


def apply_ratios(targets: DataFrame, ratios: dict[str, DataFrame],
                 prior_weight: float = 3.0) -> DataFrame:
    """Add ``moh_estimate``, ``method`` and ``support`` to rows with a donor value.

    The facility's own ratio is shrunk toward the most specific pooled ratio,
    ``(n * own + k * pooled) / (n + k)`` with ``k = prior_weight``, so a facility
    with few years leans on its peers.  Rows without any ratio keep a NULL estimate.
    """
    out = targets
    for level, keys in LEVELS:
        r = ratios[level]
        out = out.join(r if level == "facility" else F.broadcast(r), keys, "left")
    pooled_levels = [lv for lv, _ in LEVELS if lv != "facility"]
    pooled = F.coalesce(*[F.col(f"{lv}_ratio") for lv in pooled_levels])
    n_f, own = F.col("facility_n"), F.col("facility_ratio")
    shrunk = F.when(pooled.isNull(), own).otherwise(
        (n_f * own + F.lit(prior_weight) * pooled) / (n_f + F.lit(prior_weight)))
    ratio = F.when(own.isNotNull(), shrunk).otherwise(pooled)
    method = F.coalesce(*[F.when(F.col(f"{lv}_ratio").isNotNull(), F.lit(lv)) for lv, _ in LEVELS])
    support = F.coalesce(*[F.when(F.col(f"{lv}_ratio").isNotNull(), F.col(f"{lv}_n"))
                           for lv, _ in LEVELS])
    return (out.withColumn("moh_estimate", F.col("pepfar") * ratio)
            .withColumn("method", method)
            .withColumn("support", support.cast("long"))
            .drop(*[c for lv, _ in LEVELS for c in (f"{lv}_ratio", f"{lv}_n")]))


def moh_value_imputation(combined: DataFrame, min_support: int = 3) -> DataFrame:
    """Estimated ministry values for the donor-only rows of the fact table."""
    ratios = fit_ratios(combined.filter(F.col("reported_by") == "Both"), min_support)
    targets = combined.filter(F.col("reported_by") == "PEPFAR")
    return (apply_ratios(targets, ratios)
            .select("ou", "ou_uid", "snu2_uid", "facility_uid", "indicator", "period", "pepfar",
                    "moh_estimate", "method", "support"))


def holdout_error(combined: DataFrame, holdout_share: float = 0.2,
                  min_support: int = 3) -> DataFrame:
    """Held-out check of the model: hide the ministry value of a hash-chosen share of
    facilities' 'Both' rows, fit on the rest, and compare the absolute error of the
    estimate with the naive estimate "ministry = donor".  One row: n, mean absolute
    error of the model and of the naive estimate."""
    both = combined.filter(F.col("reported_by") == "Both")
    bucket = F.pmod(F.xxhash64("facility_uid", "indicator", "period"), F.lit(1000))
    held = bucket < int(holdout_share * 1000)
    train, test = both.filter(~held), both.filter(held)
    pred = apply_ratios(test, fit_ratios(train, min_support))
    return pred.agg(F.count(F.lit(1)).alias("n"),
                    F.avg(F.abs(F.col("moh_estimate") - F.col("moh"))).alias("model_mae"),
                    F.avg(F.abs(F.col("pepfar") - F.col("moh"))).alias("naive_mae"))
