"""Access review worklists: each site's memberships that are due for review, in priority order."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteroster.audit.access import ACCESS_KEY, access_paths
from siteroster.audit.revocation import latest_valid_reviews
from siteroster.folders import Folder
from siteroster.functions.text import is_non_empty, or_empty
from siteroster.functions.times import format_instant
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import first_per_key
from siteroster.sinks.sheets import read_site_sheets, write_site_sheets
from siteroster.sinks.snapshots import BASE_NAME, Snapshot
from siteroster.sources.archive import MEMBERSHIP_KEY, USER_KEY, Archive
from siteroster.workspace import materialize

# Reasons a membership is due for review, from highest to lowest priority.
REASONS = (OBJECTED, UNREVIEWED, EXPIRED) = ("objected", "unreviewed", "expired")

WORKLISTS_FOLDER = "worklists"
# Column names mapped to CSV headers, in output order.
HEADERS = {
    "group_uid": "Group UID",
    "user_uid": "User UID",
    "group_name": "Group Name",
    "user_name": "User Name",
    "reason": "Reason",
    "reviewed_at": "Reviewed At",
    "sole_categories": "Sole Categories",
}

_SHEET = "Worklist"


def write_worklists(
    archive: Archive,
    reviews: DataFrame,
    cutoff: datetime,
    root: str,
    base_name: str = BASE_NAME,
) -> Snapshot:
    """Write a CSV worklist for every site with due memberships to a new snapshot under ``root``.

    Rows are sorted by reason priority, then ``sole_categories`` descending, then group and user.
    """
    due = materialize(due_memberships(archive, reviews, cutoff))
    records = due.withColumns(
        {
            "urgency": F.array_position(F.lit(list(REASONS)), F.col("reason")),
            "stake": -F.col("sole_categories"),
            "reviewed_at": format_instant("reviewed_at"),
            "sole_categories": F.col("sole_categories").cast("string"),
        }
    )
    snapshot = Snapshot.claim(Folder(due.sparkSession, root), base_name)
    sites = due.select("site_url").distinct()
    folder = snapshot.folder / WORKLISTS_FOLDER
    sort_cols = ("urgency", "stake", "group_uid", "user_uid")
    write_site_sheets(
        sites, {_SHEET: records}, folder, {_SHEET: HEADERS}, order=sort_cols
    )
    snapshot.mark_complete()
    return snapshot


def read_worklists(snapshot: Snapshot) -> DataFrame:
    """Read a snapshot's worklists in the :func:`due_memberships` schema plus 1-based ``line_no``."""
    lines = read_site_sheets(snapshot.part(WORKLISTS_FOLDER), len(HEADERS)).filter(
        "line_no > 0"
    )
    fields = (F.col("fields")[index].alias(name) for index, name in enumerate(HEADERS))
    return lines.select("site_url", *fields, "line_no").withColumns(
        {
            "reviewed_at": F.nullif("reviewed_at", F.lit("")).cast("timestamp"),
            "sole_categories": F.col("sole_categories").cast("bigint"),
        }
    )


def due_memberships(
    archive: Archive, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return current memberships that are rejected, unreviewed or last approved before ``cutoff``.

    ``sole_categories`` counts the categories the user would lose if the membership were revoked.
    Group and user names come from the membership's first row.
    """
    current = archive.only(materialize(archive.current().runs))
    name_cols = (or_empty(name).alias(name) for name in ("group_name", "user_name"))
    user_rows = current.users.filter(is_non_empty("user_uid")).select(
        *MEMBERSHIP_KEY, *name_cols, "row_no"
    )
    reason = (
        F.when(F.col("verdict") == "mistake", OBJECTED)
        .when(F.isnull("verdict"), UNREVIEWED)
        .when(F.col("reviewed_at") < cutoff, EXPIRED)
    )
    classified = materialize(
        first_per_key(user_rows, MEMBERSHIP_KEY, ["row_no"])
        .join(latest_valid_reviews(reviews), [*MEMBERSHIP_KEY], "left")
        .withColumn("reason", reason)
    )
    due = classified.filter("reason is not null")
    user_memberships = skew_join(
        classified, due.select(*USER_KEY).distinct(), USER_KEY, "left_semi"
    )
    paths = access_paths(
        materialize(user_memberships.select(*MEMBERSHIP_KEY)), current.grants
    )
    return _with_sole_categories(due, paths).select("site_url", *HEADERS)


def _with_sole_categories(due: DataFrame, paths: DataFrame) -> DataFrame:
    """Count the categories for which each due membership is the user's only access path.

    Memberships and paths are shuffled once, by site and user. A user's path count is bounded by
    the site's grant count, regardless of group size.
    """
    detail_cols = ("group_name", "user_name", "reason", "reviewed_at")
    combined = due.select(*MEMBERSHIP_KEY, *detail_cols).unionByName(
        paths, allowMissingColumns=True
    )
    is_sole = F.count("category_uid").over(Window.partitionBy(*ACCESS_KEY)) == 1
    # Detail columns are set only on membership rows, and the category only on path rows.
    detail_aggs = (F.max(name).alias(name) for name in detail_cols)
    return (
        combined.repartition(*USER_KEY)
        .withColumn("is_sole", is_sole)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(*detail_aggs, F.count_if("is_sole").alias("sole_categories"))
        .filter("reason is not null")
    )
