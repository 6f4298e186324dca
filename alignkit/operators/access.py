"""Access control applied to the whole user table: which countries each user may
view, and who may use the reconciliation views at all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.operators.hierarchy import GLOBAL_LEVEL

# Credential ids that open the reconciliation views: the global-user group, the
# ministry-read group and the superuser role of the user directory these tables
# come from.
GLOBAL_USER_GROUP = "GxTq5yb5na4"
MOH_READ_GROUP = "HCBj4uTyMlE"
SUPERUSER_ROLE = "Nlhejn6epaj"


def country_grants(countries: DataFrame, org_units: DataFrame) -> DataFrame:
    """Which org unit grants which country: the country itself, and the global root,
    which grants every participating country.  Fixed size: two rows per country."""
    roots = [r["uid"] for r in org_units.filter(F.col("level") == GLOBAL_LEVEL).select("uid").collect()]
    c = countries.select("ou_uid", "ou_name")
    own = c.select(F.col("ou_uid").alias("grant_uid"), "ou_uid", "ou_name",
                   F.lit(False).alias("via_global"))
    root = c.select(F.explode(F.array(*map(F.lit, roots)).cast("array<string>")).alias("grant_uid"),
                    "ou_uid", "ou_name", F.lit(True).alias("via_global"))
    return own.unionByName(root)


def user_ous(users: DataFrame, countries: DataFrame, org_units: DataFrame) -> DataFrame:
    """(user, country) pairs a user may view; repeated list elements count once."""
    units = users.select("user_id", F.explode(F.array_distinct("user_orgunits")).alias("unit"))
    grants = F.broadcast(country_grants(countries, org_units))
    return (units.join(grants, units.unit == grants.grant_uid)
            .groupBy("user_id", "ou_uid")
            .agg(F.first("ou_name").alias("ou_name"), F.max("via_global").alias("via_global")))


def authorized_users(users: DataFrame, groups: Sequence[str] = (GLOBAL_USER_GROUP, MOH_READ_GROUP),
                     roles: Sequence[str] = (SUPERUSER_ROLE,)) -> DataFrame:
    """``authorized`` is true when the user holds one of ``groups`` or ``roles``;
    missing or empty lists hold nothing."""
    def holds(list_col: str, ids: Sequence[str]):
        if not ids:
            return F.lit(False)
        return F.coalesce(F.arrays_overlap(F.col(list_col),
                                           F.array(*[F.lit(i) for i in ids])), F.lit(False))
    # arrays_overlap is NULL when a list holds a NULL element but no match;
    # coalesce turns that into "not held".
    return users.select("user_id", (holds("user_groups", groups) | holds("user_roles", roles))
                        .alias("authorized"))


def authorized_country_access(users: DataFrame, countries: DataFrame,
                              org_units: DataFrame) -> DataFrame:
    """Per country: authorized users who may view it, and how many via the root."""
    ok = authorized_users(users).filter("authorized").select("user_id")
    grants = user_ous(users, countries, org_units).join(ok, "user_id", "left_semi")
    counts = grants.groupBy("ou_uid").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct(F.when(F.col("via_global"), F.col("user_id"))).alias("n_global"))
    return (countries.select("ou_uid", "ou_name").join(counts, "ou_uid", "left")
            .select("ou_uid", "ou_name", F.coalesce("n_users", F.lit(0)).alias("n_users"),
                    F.coalesce("n_global", F.lit(0)).alias("n_global")))
