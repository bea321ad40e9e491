"""Exact counts of groups, memberships and users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteroster.functions.urls import extract_tenant
from siteroster.scaling.joins import skew_join
from siteroster.sources.archive import GROUP_KEY, USER_KEY, Archive
from siteroster.workspace import materialize


def group_sizes(current: Archive) -> DataFrame:
    """Return each listed group's member count, category count and size rank within its site."""
    member_counts = current.memberships.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("member_count")
    )
    category_counts = current.grants.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("category_count")
    )
    sizes = materialize(
        current.listed_groups("group_name")
        .join(member_counts, [*GROUP_KEY], "left")
        .join(category_counts, [*GROUP_KEY], "left")
        .fillna(0)
    )
    # Rank distinct sizes only: a site with n memberships has at most about sqrt(2n) of them.
    size_window = Window.partitionBy("site_url").orderBy(F.desc("member_count"))
    rank = F.sum("count").over(size_window) - F.col("count") + 1
    size_key = ("site_url", "member_count")
    ranks = (
        sizes.groupBy(*size_key)
        .count()
        .select(*size_key, rank.cast("int").alias("size_rank"))
    )
    return skew_join(sizes, ranks, size_key).select(*sizes.columns, "size_rank")


def tenant_rollup(current: Archive) -> DataFrame:
    """Count sites, groups, memberships and distinct users per site, per tenant and overall."""
    sites = current.runs.select("site_url", F.lit(1).alias("sites"))
    groups = current.groups.groupBy("site_url").agg(
        F.count_distinct("group_uid").alias("groups")
    )
    users = current.memberships.groupBy(*USER_KEY).agg(
        F.count("*").alias("memberships")
    )
    scopes_expr = (
        "stack(3, 'site', site_url, 'tenant', tenant, 'all', '') as (level, scope)"
    )
    # Emit the grand total row even for an empty archive.
    total_row = current.runs.sparkSession.sql("SELECT 'all' AS level, '' AS scope")
    return (
        sites.unionByName(groups, allowMissingColumns=True)
        .unionByName(users, allowMissingColumns=True)
        .select("*", extract_tenant())
        .selectExpr("*", scopes_expr)
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("level", "scope")
        .agg(
            F.sum("sites").alias("site_count"),
            F.sum("groups").alias("group_count"),
            F.sum("memberships").alias("membership_count"),
            F.count_distinct("user_uid").alias("user_count"),
        )
        .fillna(0)
    )
