"""Audit checks that flag integrity and access issues in the saved exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.audit.access import ACCESS_KEY, access_paths
from siteroster.functions.text import is_non_empty, or_empty
from siteroster.functions.times import parse_day_first, utc_date
from siteroster.functions.urls import extract_tenant
from siteroster.scaling.joins import salted_join, skew_join
from siteroster.scaling.sets import fingerprint
from siteroster.sources.archive import (
    BUILTIN_CATEGORY_PREFIX,
    BUILTIN_GROUP_PREFIX,
    GRANT_KEY,
    GROUP_KEY,
    MEMBERSHIP_KEY,
    RUN_KEY,
    USER_KEY,
    Archive,
)
from siteroster.workspace import materialize


def export_integrity(archive: Archive) -> DataFrame:
    """Count rows and cross-sheet inconsistencies for every run, including unfinished runs.

    The sheets are unioned and aggregated by name, then group, then run, which avoids a join.
    """
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    sheets = {
        "groups": archive.all_groups,
        "users": archive.all_users.withColumn("is_blank", ~is_non_empty("user_uid")),
        "categories": archive.all_categories.withColumn(
            "is_blank", ~is_non_empty("category_uid")
        ),
    }
    by_name = (
        reduce(
            union_by_name,
            (df.withColumn("sheet", F.lit(name)) for name, df in sheets.items()),
        )
        .groupBy(*RUN_KEY, "group_uid", or_empty("group_name"))
        .agg(
            F.count_if(F.col("sheet") == "groups").alias("group_rows"),
            F.count_if(F.col("sheet") == "users").alias("user_rows"),
            F.count_if(F.col("sheet") == "categories").alias("category_rows"),
            F.count_if("is_blank").alias("blank_ids"),
        )
    )
    row_counts = [
        F.sum(name).alias(name) for name in ("group_rows", "user_rows", "category_rows")
    ]
    blank_ids = F.sum("blank_ids").alias("blank_ids")
    is_listed = F.col("group_rows") > 0
    link_count = F.col("user_rows") + F.col("category_rows")
    by_group = by_name.groupBy(*RUN_KEY, "group_uid").agg(
        *row_counts,
        blank_ids,
        F.sum(F.when(~is_listed, link_count)).alias("other_names"),
    )
    return (
        union_by_name(
            by_group, archive.runs.select(*RUN_KEY, F.lit(True).alias("is_run"))
        )
        .groupBy(*RUN_KEY)
        .agg(
            (F.count("is_run") > 0).alias("finished"),
            *row_counts,
            (F.sum("group_rows") - F.count_if(is_listed)).alias("repeated_groups"),
            blank_ids,
            F.sum(F.when(~is_listed, link_count)).alias("orphan_links"),
            F.sum(F.when(is_listed, F.col("other_names"))).alias("name_mismatches"),
        )
        .fillna(0)
    )


def stale_directory_sync(current: Archive, max_age_days: int = 30) -> DataFrame:
    """Return the age and state of each directory-synced group's last sync as of its export."""
    synced_groups = current.listed_groups("ad_group", "last_synchronized").filter(
        is_non_empty("ad_group")
    )
    sync_state = (
        F.when(F.col("last_synchronized") == "", "blank")
        .when(F.isnull("synchronized_at"), "unreadable")
        .when(F.col("age_days") > max_age_days, "stale")
        .otherwise("fresh")
    )
    return (
        skew_join(
            synced_groups, current.runs.select("site_url", "saved_at"), ["site_url"]
        )
        .withColumn("synchronized_at", parse_day_first(F.col("last_synchronized")))
        .withColumn(
            "age_days", F.datediff(utc_date("saved_at"), utc_date("synchronized_at"))
        )
        .withColumn("sync_state", sync_state)
        .select(*GROUP_KEY, "ad_group", "synchronized_at", "age_days", "sync_state")
    )


def directory_group_gaps(current: Archive) -> DataFrame:
    """Find users missing from a group but present in a peer synced from the same directory group.

    Each group is compared with the combined users of its directory group instead of pairwise with
    its peers, so every intermediate row is either a membership or a gap.
    """
    ad_group_key = ("tenant", "ad_group")
    synced_groups = current.listed_groups("ad_group").filter(is_non_empty("ad_group"))
    members = materialize(
        skew_join(current.memberships, synced_groups, GROUP_KEY).select(
            "*", extract_tenant()
        )
    )
    groups = members.select(*ad_group_key, *GROUP_KEY).distinct()
    peer_counts = groups.groupBy(*ad_group_key).agg(
        (F.count("*") - 1).alias("peer_count")
    )
    ad_users = members.groupBy(*ad_group_key, "user_uid").agg(
        F.count("*").alias("peers_with_user")
    )
    users_with_gaps = skew_join(ad_users, peer_counts, ad_group_key).filter(
        "peers_with_user <= peer_count"
    )
    return (
        salted_join(materialize(users_with_gaps), groups, ad_group_key)
        .join(members.select(*MEMBERSHIP_KEY), [*MEMBERSHIP_KEY], "left_anti")
        .select(*MEMBERSHIP_KEY, "ad_group", "peer_count", "peers_with_user")
    )


def redundant_memberships(current: Archive) -> DataFrame:
    """Find memberships whose categories are all also granted to the user through other groups.

    Redundancy is detected by counting the access paths to each category. Covering groups are then
    looked up only for redundant memberships, using one representative category for each distinct
    set of granting groups.
    """
    paths = materialize(access_paths(materialize(current.memberships), current.grants))
    path_counts = materialize(
        paths.groupBy(*ACCESS_KEY).agg(
            F.min("group_uid").alias("group_uid"),
            F.count("*").alias("paths"),
            fingerprint("group_uid").alias("groups"),
        )
    )
    required = path_counts.filter("paths = 1").select(*MEMBERSHIP_KEY).distinct()
    representatives = (
        path_counts.filter("paths > 1")
        .groupBy(*USER_KEY, "groups")
        .agg(F.min("category_uid").alias("category_uid"), F.count("*").alias("alike"))
    )
    shared_paths = materialize(
        skew_join(paths, representatives.drop("groups"), ACCESS_KEY)
    )
    redundant = materialize(
        skew_join(shared_paths, required, MEMBERSHIP_KEY, "left_anti")
    )
    other_paths = shared_paths.select(
        *ACCESS_KEY, F.col("group_uid").alias("other_uid")
    )
    is_same_group = F.col("other_uid") == F.col("group_uid")
    covering_groups = F.sort_array(
        F.collect_set(F.when(~is_same_group, F.col("other_uid")))
    )
    return (
        salted_join(redundant, other_paths, ACCESS_KEY)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            F.sum(F.when(is_same_group, F.col("alike"))).alias("category_count"),
            covering_groups.alias("covering_groups"),
        )
    )


def builtin_group_deviations(current: Archive) -> DataFrame:
    """Find built-in grants that are missing or extra on a site compared with most sites."""
    grants = materialize(
        current.grants.filter(F.col("group_uid").startswith(BUILTIN_GROUP_PREFIX))
    )
    builtin_grants = grants.filter(
        F.col("category_uid").startswith(BUILTIN_CATEGORY_PREFIX)
    )
    groups = grants.select(*GROUP_KEY).distinct()
    grant_stats = materialize(
        skew_join(
            builtin_grants.groupBy("group_uid", "category_uid").agg(
                F.count("*").alias("granting_sites")
            ),
            groups.groupBy("group_uid").agg(F.count("*").alias("group_sites")),
            ["group_uid"],
        )
    )
    is_majority = F.col("granting_sites") * 2 > F.col("group_sites")
    # Majority grants exist on over half the sites, so the join yields under two rows per grant.
    expected = skew_join(groups, grant_stats.filter(is_majority), ["group_uid"])
    missing = expected.join(builtin_grants, [*GRANT_KEY], "left_anti")
    extra = skew_join(
        builtin_grants, grant_stats.filter(~is_majority), ["group_uid", "category_uid"]
    )

    def label_deviations(df: DataFrame, deviation_type: str) -> DataFrame:
        deviation = F.lit(deviation_type).alias("deviation")
        return df.select(*GRANT_KEY, deviation, "granting_sites", "group_sites")

    return label_deviations(missing, "missing").union(label_deviations(extra, "extra"))
