"""Column expressions to normalize, build and parse site and admin page URLs.

URLs are treated as case-sensitive plain text and are never percent-encoded or decoded, because
captures are looked up by the exact URL that was given to the crawler.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroster.functions.text import strip
from siteroster.layout import SiteLayout

LISTING = "listing"
DETAIL = "detail"
OTHER = "other"


def normalize_site_url(raw_url: Column | str) -> Column:
    """Strip surrounding whitespace from a user-entered URL and end it with exactly one slash."""
    return F.concat(F.rtrim(strip(raw_url), F.lit("/")), F.lit("/"))


def is_site_url(site_url: Column | str, layout: SiteLayout) -> Column:
    """Check whether a normalized URL is a valid site URL. Null yields false."""
    return F.coalesce(F.rlike(site_url, F.lit(layout.site_pattern)), F.lit(False))


def extract_tenant(site_url: Column | str = "site_url") -> Column:
    """Return the lowercased text between the first ``://`` and the next dot, or an empty string."""
    return F.lower(F.regexp_extract(site_url, r"://([^.]*)\.", 1)).alias("tenant")


def listing_url(site_url: Column | str, layout: SiteLayout) -> Column:
    """Build the URL of the page that lists a site's groups."""
    return F.concat(site_url, F.lit(layout.listing_path))


def detail_url(
    site_url: Column | str, group_uid: Column | str, layout: SiteLayout
) -> Column:
    """Build the URL of the page that shows a group's users and categories."""
    return F.concat(site_url, F.lit(layout.detail_path), group_uid)


def is_page_kind(kind: str, layout: SiteLayout) -> Column:
    """Build a pushdown filter on ``url`` for the given page kind (listing or detail)."""
    is_detail = F.col("url").contains(layout.detail_path)
    return (
        is_detail
        if kind == DETAIL
        else F.col("url").endswith(layout.listing_path) & ~is_detail
    )


def page_kind(layout: SiteLayout) -> Column:
    """Classify the ``url`` column as ``LISTING``, ``DETAIL`` or ``OTHER``."""
    kind = F.when(is_page_kind(DETAIL, layout), DETAIL).when(
        is_page_kind(LISTING, layout), LISTING
    )
    return kind.otherwise(OTHER)


def parse_page_url(layout: SiteLayout) -> dict[str, Column]:
    """Parse ``url`` into ``kind``, ``site_url`` and ``group_uid``. Missing parts are null."""
    url = F.col("url")
    detail_pos = F.instr(url, layout.detail_path)
    site_length = F.when(detail_pos > 0, detail_pos - 1).when(
        url.endswith(layout.listing_path), F.length(url) - len(layout.listing_path)
    )
    return {
        "kind": page_kind(layout),
        "site_url": F.substring(url, 1, site_length),
        "group_uid": F.when(
            detail_pos > 0, F.substr(url, detail_pos + len(layout.detail_path))
        ),
    }
