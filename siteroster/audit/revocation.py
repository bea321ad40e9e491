"""Detect access that should have been revoked after a review rejected it or its user left."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteroster.audit.changes import STEP_KEY
from siteroster.functions.text import is_non_empty
from siteroster.functions.urls import extract_tenant
from siteroster.scaling.joins import salted_join, skew_join
from siteroster.scaling.ordering import OrderedGroups, last_per_key, with_position
from siteroster.sources.archive import (
    GROUP_KEY,
    MEMBERSHIP_KEY,
    RUN_KEY,
    USER_KEY,
    Archive,
)
from siteroster.workspace import materialize, stage

_GROUP_RUN_KEY = (*GROUP_KEY, "run_no")
_MEMBERSHIP_RUN_KEY = (*MEMBERSHIP_KEY, "run_no")


def latest_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a ``keep`` or ``mistake`` verdict for each membership."""
    valid_reviews = reviews.filter(
        F.col("verdict").isin("keep", "mistake") & is_non_empty("user_uid")
    )
    return last_per_key(valid_reviews, MEMBERSHIP_KEY, ["reviewed_at", "review_id"])


def revocation_followup(reviews: DataFrame, archive: Archive) -> DataFrame:
    """Report the revocation status of each membership whose latest valid verdict is ``mistake``.

    A check is a run of the site after the review, excluding runs where the group's page appears to
    have failed. ``outcome`` is ``unchecked``, ``still_member``, ``returned`` or ``removed``.
    ``gone_at`` is the time of the first check without the membership. ``bypass_categories`` counts
    the group's categories that the user can access through other groups in the last check.

    Both checks are derived from run numbers, which avoids joining reviews to all later runs.
    """
    runs = archive.numbered_runs()
    rejected = latest_valid_reviews(reviews).filter("verdict = 'mistake'")
    rejected = _with_first_run(rejected.select(*MEMBERSHIP_KEY, "reviewed_at"), runs)
    gaps = _unreadable_run_ranges(archive, runs, rejected)
    followups = materialize(_with_last_check(rejected, runs, gaps))
    checked = followups.filter("run_no is not null")
    user_rows = skew_join(
        archive.all_users, checked.select(*USER_KEY).distinct(), USER_KEY, "semi"
    )
    membership_runs = materialize(
        _with_run_number(user_rows, runs).select(*_MEMBERSHIP_RUN_KEY).distinct()
    )

    first_absences = skew_join(
        _first_absence(checked, membership_runs, gaps), runs, STEP_KEY
    )
    outcome = (
        F.when(F.isnull("run_no"), "unchecked")
        .when(F.isnull("gone_at"), "still_member")
        .when(F.col("is_held"), "returned")
        .otherwise("removed")
    )
    return (
        followups.join(
            membership_runs.withColumn("is_held", F.lit(True)),
            [*_MEMBERSHIP_RUN_KEY],
            "left",
        )
        .join(
            first_absences.selectExpr(*MEMBERSHIP_KEY, "saved_at as gone_at"),
            [*MEMBERSHIP_KEY],
            "left",
        )
        .join(
            _count_alternate_access(checked, membership_runs, archive, runs),
            [*MEMBERSHIP_KEY],
            "left",
        )
        .select(
            *MEMBERSHIP_KEY,
            "reviewed_at",
            outcome.alias("outcome"),
            "gone_at",
            F.when(F.isnotnull("run_no"), F.zeroifnull("count")).alias(
                "bypass_categories"
            ),
        )
    )


def _with_run_number(df: DataFrame, runs: DataFrame) -> DataFrame:
    return skew_join(df, runs.select(*RUN_KEY, "run_no"), RUN_KEY)


def _with_first_run(rejected: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``first_no``, the count of the site's runs saved at or before the review."""
    is_review = F.isnotnull("group_uid")
    run_events = runs.selectExpr("site_url", "saved_at as reviewed_at")
    timeline = rejected.unionByName(run_events, allowMissingColumns=True)
    ordered = OrderedGroups.of(timeline, ["site_url"], ["reviewed_at", is_review])
    return ordered.with_total_before("first_no", (~is_review).cast("int")).rows.filter(
        is_review
    )


def _unreadable_run_ranges(
    archive: Archive, runs: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return runs that list a reviewed group but have no user or category rows for it.

    ``before`` and ``after`` are the run numbers on either side of each consecutive range.
    """

    def select_group_refs(df: DataFrame, is_listing: bool) -> DataFrame:
        return df.select(*RUN_KEY, "group_uid", F.lit(is_listing).alias("is_listing"))

    group_refs = (
        select_group_refs(archive.all_groups, True)
        .union(select_group_refs(archive.all_users, False))
        .union(select_group_refs(archive.all_categories, False))
    )
    group_runs = group_refs.groupBy(*RUN_KEY, "group_uid").agg(
        F.bool_and("is_listing").alias("is_blank")
    )
    reviewed_groups = rejected.select(*GROUP_KEY).distinct()
    unreadable = _with_run_number(
        skew_join(group_runs.filter("is_blank"), reviewed_groups, GROUP_KEY), runs
    )
    numbered = with_position(
        unreadable.select(*_GROUP_RUN_KEY), "place", GROUP_KEY, ["run_no"]
    )
    range_key = (*GROUP_KEY, "stretch")
    numbered = materialize(
        numbered.selectExpr(*_GROUP_RUN_KEY, "run_no - place as stretch")
    )
    bounds = numbered.groupBy(*range_key).agg(
        (F.min("run_no") - 1).alias("before"), (F.max("run_no") + 1).alias("after")
    )
    return skew_join(numbered, bounds, range_key).drop("stretch")


def _with_last_check(
    rejected: DataFrame, runs: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Add ``run_no``, the last readable run after the review, or null if there is none."""
    last_runs = runs.groupBy("site_url").agg(F.max("run_no").alias("run_no"))
    with_last_run = skew_join(rejected, last_runs, ["site_url"], "left")
    last_readable = F.coalesce("before", "run_no")
    return skew_join(with_last_run, gaps, _GROUP_RUN_KEY, "left").select(
        *rejected.columns,
        F.when(last_readable >= F.col("first_no"), last_readable).alias("run_no"),
    )


def _first_absence(
    checked: DataFrame, membership_runs: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Return the first check in which each membership is absent.

    The only candidates are the first check overall and any that follows one with the membership.
    """
    check_ranges = checked.selectExpr(*MEMBERSHIP_KEY, "first_no", "run_no as last_no")
    candidates = (
        skew_join(membership_runs, check_ranges, MEMBERSHIP_KEY)
        .filter("run_no >= first_no")
        .selectExpr(*MEMBERSHIP_KEY, "run_no + 1 as run_no", "last_no")
        .union(check_ranges)
    )
    return (
        skew_join(candidates, gaps, _GROUP_RUN_KEY, "left")
        .withColumn("run_no", F.coalesce("after", "run_no"))
        .filter("run_no <= last_no")
        .join(membership_runs, [*_MEMBERSHIP_RUN_KEY], "left_anti")
        .groupBy(*MEMBERSHIP_KEY)
        .agg(F.min("run_no").alias("run_no"))
    )


def _count_alternate_access(
    checked: DataFrame, membership_runs: DataFrame, archive: Archive, runs: DataFrame
) -> DataFrame:
    """Count, per membership, the group's categories that the user can access via another group."""
    all_grants = _with_run_number(
        archive.all_categories.filter(is_non_empty("category_uid")), runs
    )
    checked_grants = skew_join(
        all_grants, checked.select(*STEP_KEY).distinct(), STEP_KEY, "semi"
    )
    grants = materialize(
        checked_grants.select(*_GROUP_RUN_KEY, "category_uid").distinct()
    )
    user_run_key = (*USER_KEY, "run_no")
    current = skew_join(
        membership_runs, checked.select(*user_run_key).distinct(), user_run_key, "semi"
    )
    user_access = (
        salted_join(current, grants, _GROUP_RUN_KEY)
        .groupBy(*user_run_key, "category_uid")
        .agg(F.min("group_uid").alias("least"), F.max("group_uid").alias("greatest"))
    )
    rejected_grants = salted_join(
        checked.select(*_MEMBERSHIP_RUN_KEY), grants, _GROUP_RUN_KEY
    )
    return (
        skew_join(rejected_grants, user_access, [*user_run_key, "category_uid"])
        .filter("least != group_uid or greatest != group_uid")
        .groupBy(*MEMBERSHIP_KEY)
        .count()
    )


def lingering_access(archive: Archive) -> DataFrame:
    """Return current memberships of accounts no longer in any of a tenant's directory-synced groups.

    An account qualifies if it was removed from a group that was synced both before and after the
    removal and still had other members, which rules out a failed page. ``dropped_at`` is the time
    of the latest removal, and ``last_seen_at`` that of the export still showing the membership.
    """
    memberships = materialize(
        _filter_synced_or_current(
            archive, stage(_with_is_current(archive.numbered_runs()))
        )
    )
    account_key = ["tenant", "user_uid"]
    removals = _membership_removals(memberships.filter("is_fed")).select(
        "*", extract_tenant()
    )
    last_removals = stage(
        removals.groupBy(account_key).agg(F.max("saved_at").alias("dropped_at"))
    )

    current = memberships.filter("is_current").select("*", extract_tenant())
    candidates = stage(
        skew_join(current, last_removals, account_key).drop("run_no").distinct()
    )
    synced_accounts = candidates.filter("is_fed").select(account_key).distinct()
    lingering = skew_join(candidates, synced_accounts, account_key, "anti")
    grants = skew_join(
        archive.current().grants, candidates.select(*GROUP_KEY), GROUP_KEY, "semi"
    )
    return skew_join(
        lingering, grants.groupBy(*GROUP_KEY).count(), GROUP_KEY, "left"
    ).select(
        *MEMBERSHIP_KEY,
        "tenant",
        "dropped_at",
        F.col("saved_at").alias("last_seen_at"),
        F.zeroifnull("count").alias("category_count"),
    )


def _with_is_current(runs: DataFrame) -> DataFrame:
    last_runs = last_per_key(runs, ["site_url"], ["run_no"])
    return skew_join(
        runs,
        last_runs.select(*STEP_KEY, F.lit(True).alias("is_current")),
        STEP_KEY,
        "left",
    )


def _filter_synced_or_current(archive: Archive, runs: DataFrame) -> DataFrame:
    """Return Users rows from a directory-synced group (``is_fed``) or the site's current run."""
    synced_groups = (
        _with_run_number(archive.all_groups, runs)
        .groupBy(*_GROUP_RUN_KEY)
        .agg(F.min_by(is_non_empty("ad_group"), "row_no").alias("is_fed"))
        .filter("is_fed")
    )
    valid_users = skew_join(
        archive.all_users.filter(is_non_empty("user_uid")), runs, RUN_KEY
    )
    return (
        skew_join(valid_users, stage(synced_groups), _GROUP_RUN_KEY, "left")
        .filter("is_fed or is_current")
        .select(*_MEMBERSHIP_RUN_KEY, "is_fed", "is_current", "saved_at")
    )


def _membership_removals(memberships: DataFrame) -> DataFrame:
    """Return each removal from a group that still had members, with that run's ``saved_at``.

    The window is partitioned by membership, so partitions stay small for any group or site size.
    """
    next_run_no = F.lead("run_no").over(
        Window.partitionBy(*MEMBERSHIP_KEY).orderBy("run_no")
    )
    absences = (
        memberships.select(
            *_MEMBERSHIP_RUN_KEY, "is_current", next_run_no.alias("next_no")
        )
        .filter("is_current is null and (next_no is null or next_no > run_no + 1)")
        .select(*MEMBERSHIP_KEY, (F.col("run_no") + 1).alias("run_no"))
    )
    non_empty_groups = memberships.select(*_GROUP_RUN_KEY, "saved_at").distinct()
    return skew_join(absences, non_empty_groups, _GROUP_RUN_KEY)
