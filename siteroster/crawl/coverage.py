"""Reports on how well the captures cover the pages required by the extraction."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.functions.times import to_micros
from siteroster.functions.urls import (
    DETAIL,
    LISTING,
    OTHER,
    parse_page_url,
    extract_tenant,
)
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import is_ready
from siteroster.operators.groups import detail_requests, extract_groups, grid_rows
from siteroster.plans.extraction import Extraction
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import with_position
from siteroster.workspace import materialize


def site_extraction_summary(extraction: Extraction) -> DataFrame:
    """Return each valid site's outcome, row counts and the fetch time range of the captures used."""
    is_group = F.col("kind") == DETAIL
    failed_groups = F.count_if(is_group & ~is_ready())
    outcome = (
        F.when(F.bool_or(~is_group & ~is_ready()), "failed")
        .when(failed_groups > 0, "partial")
        .otherwise("complete")
    )
    ready_fetched_at = F.when(is_ready(), F.col("fetched_at"))
    return extraction.requests.groupBy("site_url").agg(
        outcome.alias("outcome"),
        F.count_if(is_group).alias("group_rows"),
        F.zeroifnull(F.sum(F.array_size("users"))).alias("user_rows"),
        F.zeroifnull(F.sum(F.array_size("categories"))).alias("category_rows"),
        failed_groups.alias("failed_groups"),
        F.min(ready_fetched_at).alias("oldest_fetch"),
        F.max(ready_fetched_at).alias("newest_fetch"),
    )


def recapture_queue(
    extraction: Extraction, captures: DataFrame, max_age: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return required pages that failed or are stale, with their queue position per tenant.

    Listings sort first because they determine which other pages are required, then oldest first.
    Age is relative to the newest capture rather than the wall clock, so the queue is deterministic.
    """
    fetched_micros = F.unix_micros("fetched_at")
    latest_micros = captures.agg(F.max(fetched_micros)).scalar()
    is_stale = fetched_micros.isNull() | (
        fetched_micros < latest_micros - to_micros(max_age)
    )
    reason = F.when(~is_ready(), F.col("status")).when(is_stale, "stale")
    due = (
        extraction.requests.select(
            "url", extract_tenant(), "kind", reason.alias("reason"), "fetched_at"
        )
        .dropna(subset="reason")
        .distinct()
    )
    sort_cols = [F.col("kind") != LISTING, "fetched_at", "url"]
    return with_position(due, "queue_pos", ["tenant"], sort_cols, start=1)


def unrequested_captures(
    extraction: Extraction, captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return captured URLs the extraction never requests, with the reason and storage usage."""
    url_stats = (
        captures.select(
            "url", "page_id", F.zeroifnull(F.octet_length("html")).alias("size")
        )
        .distinct()
        .groupBy("url")
        .agg(F.count("*").alias("capture_count"), F.sum("size").alias("html_bytes"))
    )
    listings = materialize(extraction.listings)
    details = detail_requests(extract_groups(grid_rows(listings)), layout)
    unrequested = url_stats.join(
        listings.select("url").union(details.select("url")), "url", "left_anti"
    )
    reason = (
        F.when(F.col("kind") == OTHER, "other_page")
        .when(F.isnull("status"), "unknown_site")
        .when(~is_ready(), "listing_failed")
        .otherwise("unlisted_group")
    )
    parsed = unrequested.withColumns(parse_page_url(layout))
    with_status = skew_join(
        parsed, listings.select("site_url", "status"), ["site_url"], "left"
    )
    return with_status.select(
        "url", reason.alias("reason"), "capture_count", "html_bytes"
    )
