"""Merge a new extraction into stored tables.

A row is deleted only when a successfully read page confirms that it is gone. If the page failed,
the stored row is kept, so an outage is never mistaken for deleted groups or revoked access.

Merges are idempotent per batch ID. Reusing a batch ID for different changes raises an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.text import is_non_empty, or_empty
from siteroster.operators.captures import is_ready
from siteroster.operators.groups import GROUP_FIELDS, extract_groups, grid_rows
from siteroster.operators.links import SOURCE_ORDER
from siteroster.plans.extraction import Extraction
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import first_per_key
from siteroster.sinks.keyed_table import KeyedTable
from siteroster.sources.archive import GROUP_KEY, MEMBERSHIP_KEY
from siteroster.workspace import materialize


def groups_table(folder: Folder) -> KeyedTable:
    """Return the groups table, with one row per site and group."""
    return KeyedTable(folder, _texts(*GROUP_KEY, *GROUP_FIELDS), GROUP_KEY)


def memberships_table(folder: Folder) -> KeyedTable:
    """Return the memberships table, with one row per site, group and user."""
    return KeyedTable(folder, _texts(*MEMBERSHIP_KEY, "user_name"), MEMBERSHIP_KEY)


def deduplicate_memberships(users: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate Users rows by membership key, keeping the first user name in ``order``."""
    memberships = users.filter(is_non_empty("user_uid")).select(
        *MEMBERSHIP_KEY, or_empty("user_name").alias("user_name"), *order
    )
    return first_per_key(memberships, MEMBERSHIP_KEY, order).drop(*order)


def merge_groups(table: KeyedTable, extraction: Extraction, batch_id: str) -> DataFrame:
    """Merge the extracted groups into ``table``, and return every group with its ``action``."""
    listings = materialize(extraction.listings)
    incoming = first_per_key(
        extract_groups(grid_rows(listings)), GROUP_KEY, ["group_pos"]
    )
    joined = _with_listing_status(
        _join_stored_and_incoming(table.read(), incoming, GROUP_KEY, GROUP_FIELDS),
        listings,
    )
    return _apply_merge(
        table, batch_id, joined, GROUP_KEY, known_gone=F.col("listing_read")
    )


def merge_memberships(
    table: KeyedTable, extraction: Extraction, batch_id: str
) -> DataFrame:
    """Merge the extracted memberships into ``table``, and return each with its ``action``."""
    incoming = deduplicate_memberships(extraction.users, SOURCE_ORDER)
    joined = _join_stored_and_incoming(
        table.read(), incoming, MEMBERSHIP_KEY, ["user_name"]
    )
    failed_groups = (
        extraction.details.filter(~is_ready()).select(*GROUP_KEY, "status").distinct()
    )
    can_delete = F.col("listing_read") & F.isnull("status")
    with_status = skew_join(
        _with_listing_status(joined, extraction.listings),
        failed_groups,
        GROUP_KEY,
        "left",
    )
    return _apply_merge(table, batch_id, with_status, MEMBERSHIP_KEY, can_delete)


def _texts(*col_names: str) -> str:
    return ", ".join(f"{name} string" for name in col_names)


def _join_stored_and_incoming(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    old = stored.select(*key, F.struct(*value_cols).alias("old"))
    return old.join(
        incoming.select(*key, F.struct(*value_cols).alias("new")), list(key), "full"
    )


def _with_listing_status(joined: DataFrame, listings: DataFrame) -> DataFrame:
    listing_status = listings.select("site_url", is_ready().alias("listing_read"))
    return skew_join(joined, listing_status, ["site_url"], "left")


def _apply_merge(
    table: KeyedTable,
    batch_id: str,
    joined: DataFrame,
    key: Sequence[str],
    known_gone: Column,
) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), F.when(known_gone, "deleted").otherwise("kept"))
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    classified = joined.select(
        *key, action.alias("action"), F.coalesce(new, old).alias("values")
    )
    actions = materialize(classified.select(*key, "action", "values.*"))
    upserts = actions.filter("action in ('inserted', 'updated')")
    deletes = actions.filter("action = 'deleted'")
    if (
        not table.apply(batch_id, upserts, deletes)
        and not upserts.union(deletes).isEmpty()
    ):
        raise ValueError(
            f"batch {batch_id!r} was applied before, so these changes need another name"
        )
    return actions
