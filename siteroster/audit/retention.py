"""Archive retention: pseudonymize the ids and remove the names of long-inactive accounts.

Each id maps to the same pseudonym in every table, so counts and histories are preserved.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.text import is_non_empty, sha256
from siteroster.scaling.joins import skew_join
from siteroster.sinks.snapshots import BASE_NAME, Snapshot, write_snapshot
from siteroster.sources.archive import Archive
from siteroster.workspace import stage


def mask_departed_accounts(
    archive: Archive,
    reviews: DataFrame,
    cutoff: datetime,
    secret: str,
    root: str,
    base_name: str = BASE_NAME,
) -> Snapshot:
    """Write full masked copies of ``export_users`` and ``membership_reviews`` to a new snapshot.

    The snapshot contains neither the secret nor a mapping to the original ids, and the input tables
    are not modified. The secret appears in the query plan, so keep Spark's event log private.
    """
    if not secret:
        raise ValueError(
            "without a secret, anyone could find the pseudonym of a known id"
        )
    active_ids = stage(active_accounts(archive, reviews, cutoff))
    tables = {"export_users": archive.all_users, "membership_reviews": reviews}
    masked = {
        name: mask_inactive_accounts(df, active_ids, secret)
        for name, df in tables.items()
    }
    return write_snapshot(masked, Folder(reviews.sparkSession, root), base_name)


def active_accounts(
    archive: Archive, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each ``user_uid`` in a current run, or in a run or review at or after ``cutoff``."""
    runs = archive.runs.filter(F.col("saved_at") >= cutoff).union(
        archive.current().runs
    )
    reviewed_ids = reviews.filter(F.col("reviewed_at") >= cutoff).select("user_uid")
    active_ids = archive.only(runs).users.select("user_uid").union(reviewed_ids)
    return active_ids.filter(is_non_empty("user_uid")).distinct()


def mask_inactive_accounts(
    df: DataFrame, active_ids: DataFrame, secret: str
) -> DataFrame:
    """Hash the id and null the name of accounts not in ``active_ids``, skipping blank ids."""
    flagged = skew_join(
        df, active_ids.withColumn("_active", F.lit(True)), ["user_uid"], "left"
    )
    is_inactive = is_non_empty("user_uid") & F.isnull("_active")
    masks = {
        "user_uid": sha256(F.concat(F.lit(f"{secret}|"), "user_uid")),
        "user_name": None,
    }
    masked_cols = {
        name: F.when(is_inactive, mask).otherwise(F.col(name))
        for name, mask in masks.items()
        if name in df.columns
    }
    return flagged.withColumns(masked_cols).select(df.columns)
