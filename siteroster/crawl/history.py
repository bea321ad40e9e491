"""Point-in-time queries, change tracking and compaction over historical captures."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.text import sha256
from siteroster.functions.urls import DETAIL, LISTING, parse_page_url
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import (
    CAPTURE_ORDER,
    CONTENT_COLUMNS,
    is_ready,
    member_ids,
    filter_by_kind,
    read_pages,
)
from siteroster.operators.groups import detail_requests, extract_groups, grid_rows
from siteroster.operators.links import group_users
from siteroster.operators.sites import listing_requests
from siteroster.scaling.joins import apply_bloom_filter
from siteroster.scaling.ordering import OrderedGroups, last_per_key
from siteroster.sinks.datasets import read_dataset, write_dataset
from siteroster.sinks.snapshots import BASE_NAME, Snapshot
from siteroster.workspace import materialize


def last_good_users(
    sites: DataFrame, captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build the Users relation from each page's latest ready capture.

    ``page_id`` identifies the detail capture used. ``outdated`` flags rows for which a newer,
    failed capture of the listing or detail page was skipped.
    """
    order_key = F.struct(*CAPTURE_ORDER)
    content = F.struct("page_id", "grid_rows", "users")
    pages = materialize(
        _read_user_pages(captures, layout)
        .groupBy("url")
        .agg(
            F.max_by(content, F.when(is_ready(), order_key)).alias("good"),
            F.max_by(~is_ready(), order_key).alias("outdated"),
        )
        .select("url", "good.*", "outdated")
    )
    listings = pages.withColumnRenamed("outdated", "listing_outdated")
    groups = _extract_listed_groups(sites, listings, "listing_outdated", layout)
    is_outdated = F.col("outdated") | F.col("listing_outdated")
    details = groups.join(pages, "url").withColumn("outdated", is_outdated)
    return group_users(details, carry=["page_id", "outdated"])


def users_as_of(
    sites: DataFrame,
    captures: DataFrame,
    timestamps: Sequence[datetime],
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build the Users relation as of each timestamp. Timestamps must be timezone-aware.

    Each capture is parsed once, regardless of the number of timestamps.
    """
    eligible_captures = captures.filter(F.col("fetched_at") <= max(timestamps))
    candidates = (
        _read_user_pages(eligible_captures, layout)
        .select("url", *CAPTURE_ORDER, "grid_rows", "users")
        .withColumn("as_of", F.explode(F.lit(sorted(set(timestamps)))))
        .filter("fetched_at <= as_of")
    )
    pages = materialize(last_per_key(candidates, ["as_of", "url"], CAPTURE_ORDER))
    details = _extract_listed_groups(sites, pages, "as_of", layout).join(
        pages, ["as_of", "url"]
    )
    users = group_users(details, carry=["as_of"])
    return users.select("as_of", *users.columns[:-1])


def _read_user_pages(captures: DataFrame, layout: SiteLayout) -> DataFrame:
    relevant = filter_by_kind(captures, LISTING, DETAIL, layout=layout)
    return read_pages(relevant, ["grid_rows", "users"], layout)


def _extract_listed_groups(
    sites: DataFrame, pages: DataFrame, passthrough_col: str, layout: SiteLayout
) -> DataFrame:
    listings = listing_requests(sites, layout).join(pages, "url")
    return detail_requests(
        extract_groups(grid_rows(listings, [passthrough_col]), [passthrough_col]),
        layout,
    )


def capture_member_changes(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the users added to or removed from each group between consecutive ready captures."""
    timestamped = filter_by_kind(captures, DETAIL, layout=layout).filter(
        "fetched_at is not null"
    )
    pages = (
        read_pages(timestamped, ["users"], layout)
        .filter(is_ready())
        .select("url", *CAPTURE_ORDER, member_ids().alias("members"))
        .distinct()
    )
    added = F.array_except("members", "before.members")
    removed = F.array_except("before.members", "members")
    changes = F.stack(F.lit(2), F.lit("added"), added, F.lit("removed"), removed)
    return (
        OrderedGroups.of(pages, ["url"], CAPTURE_ORDER)
        .with_previous("before", F.struct("page_id", "members"))
        .rows.filter("members != before.members")
        .withColumns(parse_page_url(layout))
        .select("*", changes.alias("action", "user_uids"))
        .select(
            "page_id",
            F.explode("user_uids").alias("user_uid"),
            "site_url",
            "group_uid",
            "action",
            "fetched_at",
            F.col("before.page_id").alias("previous_page_id"),
        )
    )


def capture_series(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per series of a URL's consecutive captures with the same status and content.

    ``page_id`` is the last capture in the series. Only a digest of each page's content is shuffled.
    """
    digest = sha256(F.to_json(F.struct("status", *CONTENT_COLUMNS))).alias("digest")
    pages = (
        read_pages(captures, CONTENT_COLUMNS, layout)
        .select("url", *CAPTURE_ORDER, digest)
        .distinct()
    )
    series_start_id = F.when(
        ~F.col("digest").eqNullSafe(F.col("digest_before")), F.col("page_id")
    )
    last_capture = F.max(F.struct(*CAPTURE_ORDER))
    return (
        OrderedGroups.of(pages, ["url"], CAPTURE_ORDER)
        .with_previous("digest_before", F.col("digest"))
        .with_previous("opening_before", series_start_id)
        .rows.groupBy(
            "url", F.coalesce(series_start_id, "opening_before").alias("first_page_id")
        )
        .agg(last_capture.alias("last"), F.count("*").alias("capture_count"))
        .select(
            "last.page_id", "url", "last.fetched_at", "first_page_id", "capture_count"
        )
    )


def compact_captures(
    captures: DataFrame,
    root: str,
    base_name: str = BASE_NAME,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> Snapshot:
    """Write a ``series`` table and a ``captures`` table with the full last capture of each series.

    Extraction gives the same result on the compacted table. The source table is not modified.
    """
    snapshot = Snapshot.claim(Folder(captures.sparkSession, root), base_name)
    write_dataset(capture_series(captures, layout), snapshot.folder / "series")
    retained_ids = read_dataset(snapshot.folder / "series").select("page_id")
    write_dataset(
        filter_captures_by_id(captures, retained_ids), snapshot.folder / "captures"
    )
    snapshot.mark_complete()
    return snapshot


def filter_captures_by_id(captures: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Return the captures in ``page_ids``, deduplicated by ``page_id``.

    A Bloom filter drops nearly all other captures before any HTML is shuffled.
    """
    candidates = apply_bloom_filter(captures, page_ids, "page_id").dropDuplicates(
        ["page_id"]
    )
    return candidates.join(page_ids, "page_id", "left_semi").select(captures.columns)
