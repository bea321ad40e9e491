"""Operators that normalize and validate user-entered site URLs and build listing page requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.functions.urls import (
    is_site_url,
    listing_url,
    parse_page_url,
    normalize_site_url,
)
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout

# At eight bytes per site hash, a list of this size is still cheap to broadcast.
MAX_BROADCAST_SITES = 1_000_000


def normalize_site_urls(sites: DataFrame) -> DataFrame:
    """Add ``site_url``, the normalized form of ``raw_url``."""
    return sites.withColumn("site_url", normalize_site_url("raw_url"))


def validate_site_urls(
    sites: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add ``site_url`` and ``is_valid``. Invalid entries are kept so they can be reported."""
    return normalize_site_urls(sites).withColumn(
        "is_valid", is_site_url("site_url", layout)
    )


def listing_requests(
    sites: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``site_url, url, entry_count``, with one listing request per distinct valid site."""
    return (
        validate_site_urls(sites, layout)
        .filter("is_valid")
        .groupBy("site_url")
        .agg(F.count("*").alias("entry_count"))
        .select("site_url", listing_url("site_url", layout).alias("url"), "entry_count")
    )


def filter_to_sites(
    captures: DataFrame,
    sites: DataFrame,
    layout: SiteLayout = DEFAULT_LAYOUT,
    max_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Filter out captures of unlisted sites to avoid parsing them.

    The filter applies only if the site list can be broadcast, since shuffling HTML would cost more
    than it saves. Otherwise all captures are returned, and downstream URL joins drop the extras.
    """
    if sites.count() > max_sites:
        return captures
    site_hashes = sites.select(
        F.xxhash64(normalize_site_url("raw_url")).alias("site_hash")
    )
    join_condition = F.xxhash64(parse_page_url(layout)["site_url"]) == F.col(
        "site_hash"
    )
    return captures.join(F.broadcast(site_hashes), join_condition, "left_semi")
