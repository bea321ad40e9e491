"""Effective access reports. Users inherit the categories of their groups on the same site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.crawl.coverage import site_extraction_summary
from siteroster.functions.text import is_non_empty, or_empty
from siteroster.functions.urls import extract_tenant
from siteroster.plans.extraction import Extraction
from siteroster.scaling.joins import HotKeys, salted_join, skew_join
from siteroster.scaling.sets import fingerprint
from siteroster.sources.archive import (
    GRANT_KEY,
    GROUP_KEY,
    MEMBERSHIP_KEY,
    USER_KEY,
    Archive,
)
from siteroster.workspace import materialize

ACCESS_KEY = (*USER_KEY, "category_uid")

# Id of the built-in site administrators group.
ADMINISTRATORS_GROUP = "b0000000-0000-4000-8000-000000000001"


def access_paths(memberships: DataFrame, grants: DataFrame) -> DataFrame:
    """Join memberships to grants, returning one row per user, category and granting group.

    The join is salted to spread very large groups across tasks. ``memberships`` is scanned twice,
    so callers should materialize it.
    """
    return salted_join(memberships, materialize(grants), GROUP_KEY)


def _sorted_groups(group_uid: Column | str = "group_uid") -> Column:
    return F.sort_array(F.collect_list(group_uid))


def _extraction_access_paths(extraction: Extraction) -> DataFrame:
    users = extraction.users.filter(is_non_empty("user_uid"))
    categories = extraction.categories.filter(is_non_empty("category_uid"))
    # Each group's detail page already gives an upper bound on its user and category counts.
    sizes = extraction.details.select(
        *GROUP_KEY, F.array_size("users"), F.array_size("categories")
    )
    return HotKeys.of(sizes, F.max).join(
        users.groupBy(*MEMBERSHIP_KEY).agg(F.min("user_name").alias("user_name")),
        categories.groupBy(*GRANT_KEY).agg(
            F.min("category_name").alias("category_name")
        ),
        GROUP_KEY,
    )


def effective_access(extraction: Extraction) -> DataFrame:
    """Return one row per extracted site, user and accessible category, with the granting groups."""
    return (
        _extraction_access_paths(extraction)
        .groupBy(*ACCESS_KEY)
        .agg(
            F.min("user_name").alias("user_name"),
            F.min("category_name").alias("category_name"),
            _sorted_groups().alias("via_groups"),
        )
    )


def access_drift_since_export(extraction: Extraction, archive: Archive) -> DataFrame:
    """Return the access gained or lost between each site's current export and its captured pages.

    Only fully extracted sites are compared, so that page failures are not reported as lost access.
    """
    complete_sites = site_extraction_summary(extraction).filter("outcome = 'complete'")
    baseline = archive.only(
        materialize(archive.current().runs.join(complete_sites, "site_url", "semi"))
    )
    path_key = (*ACCESS_KEY, "group_uid")
    memberships = materialize(baseline.memberships)
    before = access_paths(memberships, baseline.grants).select(*path_key, F.lit(False))
    after = _extraction_access_paths(extraction).select(
        *path_key, F.lit(True).alias("is_after")
    )
    action = F.when(F.bool_and("is_after"), "gained").when(
        ~F.bool_or("is_after"), "lost"
    )
    changes = (
        after.union(before)
        .groupBy(*ACCESS_KEY)
        .agg(action.alias("action"), _sorted_groups().alias("via_groups"))
        .dropna(subset="action")
    )
    return skew_join(changes, baseline.runs.select("site_url", "run_id"), ["site_url"])


def category_exposure(current: Archive) -> DataFrame:
    """Return each category's group count and the number and share of site users with access."""
    category_key = ("site_url", "category_uid")
    memberships = materialize(current.memberships)
    categories = (
        current.categories.filter(is_non_empty("category_uid"))
        .groupBy(*category_key)
        .agg(
            or_empty(F.min_by("category_name", "row_no")).alias("category_name"),
            F.count_distinct("group_uid").alias("group_count"),
        )
    )
    distinct_users = F.count_distinct("user_uid")
    category_counts = (
        access_paths(memberships, current.grants)
        .groupBy(*category_key)
        .agg(distinct_users.alias("users"))
    )
    site_counts = memberships.groupBy("site_url").agg(
        distinct_users.alias("site_users")
    )
    category_stats = categories.join(category_counts, [*category_key], "left")
    user_count = F.zeroifnull("users")
    return skew_join(category_stats, site_counts, ["site_url"], "left").select(
        *categories.columns,
        user_count.alias("user_count"),
        (user_count / F.col("site_users")).alias("user_share"),
    )


def access_roles(current: Archive) -> DataFrame:
    """Return one row per site and distinct set of accessible categories, even the empty set."""
    memberships = materialize(current.memberships)
    user_access = access_paths(memberships, current.grants).select(*ACCESS_KEY)
    users = (
        memberships.unionByName(user_access, allowMissingColumns=True)
        .groupBy(*USER_KEY)
        .agg(
            F.sort_array(F.collect_set("category_uid")).alias("category_uids"),
            fingerprint("group_uid").alias("groups"),
        )
    )
    return (
        users.groupBy("site_url", "category_uids")
        .agg(
            F.min("user_uid").alias("first_user_uid"),
            F.count("*").alias("user_count"),
            F.count_distinct("groups").alias("group_sets"),
        )
        .select(
            "site_url", "first_user_uid", "category_uids", "user_count", "group_sets"
        )
    )


def user_access_profiles(current: Archive) -> DataFrame:
    """Return one row per account with its most common name and access counts across all sites."""
    memberships = materialize(current.memberships)
    membership_counts = (
        memberships.groupBy(*USER_KEY)
        .count()
        .groupBy("user_uid")
        .agg(
            F.count_distinct(extract_tenant()).alias("tenant_count"),
            F.count("*").alias("site_count"),
            F.sum("count").alias("group_count"),
        )
    )
    category_counts = (
        access_paths(memberships, current.grants)
        .groupBy("user_uid")
        .agg(F.count_distinct("site_url", "category_uid").alias("category_count"))
    )
    names = (
        current.users.filter(is_non_empty("user_uid") & is_non_empty("user_name"))
        .groupBy("user_uid", "user_name")
        .agg(F.count_distinct("site_url").alias("sites"))
        .groupBy("user_uid")
        .agg(
            F.min_by("user_name", F.struct(-F.col("sites"), "user_name")).alias(
                "user_name"
            ),
            F.count("*").alias("name_count"),
        )
    )
    return (
        names.join(membership_counts, "user_uid", "right")
        .join(category_counts, "user_uid", "left")
        .fillna(0, ["name_count", "category_count"])
    )


def administrator_accounts(
    current: Archive, group_uid: str = ADMINISTRATORS_GROUP
) -> DataFrame:
    """List each tenant's admins, counting sole-admin sites and other tenants they administer."""
    accounts = materialize(
        current.users.filter(is_non_empty("user_uid"))
        .groupBy(*USER_KEY)
        .agg(F.bool_or(F.col("group_uid") == group_uid).alias("is_admin"))
    )
    sole_admins = (
        accounts.filter("is_admin")
        .groupBy("site_url")
        .agg(F.min("user_uid").alias("user_uid"), (F.count("*") == 1).alias("is_sole"))
        .filter("is_sole")
    )
    admins = materialize(
        accounts.unionByName(sole_admins, allowMissingColumns=True)
        .groupBy(extract_tenant(), "user_uid")
        .agg(
            F.count_if("is_admin").alias("admin_sites"),
            F.count_if("is_sole").alias("sole_admin_sites"),
            F.count("is_admin").alias("member_sites"),
        )
        .filter("admin_sites > 0")
    )
    tenant_counts = admins.groupBy("user_uid").agg(
        (F.count("*") - 1).alias("other_tenants")
    )
    return skew_join(admins, tenant_counts, ["user_uid"]).select(
        *admins.columns, "other_tenants"
    )
