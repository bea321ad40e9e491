"""Change detection between consecutive exports of a site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.functions.text import is_non_empty, or_empty
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import OrderedGroups
from siteroster.sources.archive import MEMBERSHIP_KEY, RUN_KEY, Archive

# A step is the transition between consecutive runs of a site, keyed by the later run's number.
STEP_KEY = ("site_url", "run_no")

# Excludes the last sync time, since a change to that alone does not count as an edit.
EDITABLE_FIELDS = ("group_name", "group_description", "ad_group")


def _explode_to_steps(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Emit each row twice: as the after state of its run's step and before state of the next."""
    return (
        skew_join(df, runs.select(*RUN_KEY, "run_no"), RUN_KEY)
        .withColumn("is_before", F.explode(F.lit([False, True])))
        .withColumn("run_no", F.col("run_no") + F.col("is_before").cast("int"))
        .drop("run_id")
    )


def membership_steps(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Flag whether each membership exists ``before`` and ``after`` each step it appears in.

    ``runs`` must have a ``run_no`` column. Includes the steps into a site's first run and out of
    its last run.
    """
    return (
        _explode_to_steps(users.filter(is_non_empty("user_uid")), runs)
        .groupBy(*MEMBERSHIP_KEY, "run_no")
        .agg(
            F.bool_or("is_before").alias("before"),
            F.bool_or(~F.col("is_before")).alias("after"),
        )
    )


def membership_history(archive: Archive) -> DataFrame:
    """Return one validity interval per membership and span of consecutive runs containing it.

    Only the steps where a membership starts or ends are sorted, regardless of its duration.
    """
    runs = archive.numbered_runs()
    change_points = membership_steps(archive.all_users, runs).filter("before != after")
    change_events = skew_join(change_points, runs, STEP_KEY, "left")
    return (
        OrderedGroups.of(change_events, MEMBERSHIP_KEY, ["run_no"])
        .with_next("end", F.struct("run_no", "saved_at"))
        .rows.filter("after")
        .select(
            *MEMBERSHIP_KEY,
            F.col("run_id").alias("first_run_id"),
            F.col("saved_at").alias("valid_from"),
            F.col("end.saved_at").alias("valid_to"),
            (F.col("end.run_no") - F.col("run_no")).alias("run_count"),
        )
    )


def group_changes(archive: Archive) -> DataFrame:
    """Return the groups created, deleted or edited in each run relative to the previous run."""
    runs = archive.numbered_runs()
    fields = F.struct(*(or_empty(name).alias(name) for name in EDITABLE_FIELDS))
    is_before = F.col("is_before")
    old = F.col("old")
    new = F.col("new")
    changed_groups = (
        _explode_to_steps(archive.all_groups, runs)
        .filter("run_no > 0")
        .groupBy(*STEP_KEY, "group_uid")
        .agg(
            F.min_by(fields, F.when(is_before, F.col("row_no"))).alias("old"),
            F.min_by(fields, F.when(~is_before, F.col("row_no"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
    )
    action = (
        F.when(old.isNull(), "created")
        .when(new.isNull(), "deleted")
        .otherwise("edited")
    )
    changed_fields = F.array(
        *(F.when(old[name] != new[name], name) for name in EDITABLE_FIELDS)
    )
    return skew_join(changed_groups, runs, STEP_KEY).select(
        "run_id",
        "group_uid",
        "site_url",
        action.alias("action"),
        F.array_compact(changed_fields).alias("changed_fields"),
        old["group_name"].alias("old_name"),
        new["group_name"].alias("new_name"),
    )


def joiners_movers_leavers(archive: Archive) -> DataFrame:
    """Count users who joined, changed groups, left or stayed in each run after a site's first."""
    runs = archive.numbered_runs()
    before = F.col("before")
    after = F.col("after")
    moved = F.col("moved")
    conditions = {
        "joiners": ~before,
        "movers": before & after & moved,
        "leavers": ~after,
        "stayers": ~moved,
    }
    counts = (
        membership_steps(archive.all_users, runs)
        .groupBy(*STEP_KEY, "user_uid")
        .agg(
            F.bool_or(before != after).alias("moved"),
            F.bool_or(before).alias("before"),
            F.bool_or(after).alias("after"),
        )
        .groupBy(*STEP_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    prev_runs = runs.selectExpr(
        "site_url", "run_no + 1 as run_no", "run_id as previous_run_id"
    )
    return (
        runs.join(prev_runs, [*STEP_KEY])
        .join(counts, [*STEP_KEY], "left")
        .select("run_id", "site_url", "saved_at", "previous_run_id", *conditions)
        .fillna(0, list(conditions))
    )
