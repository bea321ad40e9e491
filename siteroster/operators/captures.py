"""Classify and validate page captures, and select the latest capture per URL."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.functions.selectors import (
    ContainerItems,
    ElementIds,
    HasElement,
    Selector,
    TableRows,
)
from siteroster.functions.urls import (
    DETAIL,
    LISTING,
    is_page_kind,
    parse_page_url,
    page_kind,
)
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.html import parse_pages
from siteroster.scaling.ordering import last_per_key

# Capture statuses in order of precedence; the first match applies.
MISSING_PAGE = "missing_page"
LOGIN_REDIRECT = "login_redirect"
PARSE_ERROR = "parse_error"
NOT_READY = "not_ready"
READY = "ready"

# Sort key for a URL's captures, oldest to newest. Null timestamps sort first.
CAPTURE_ORDER = ("fetched_at", "page_id")

# Page content columns used by the extraction.
LINK_COLUMNS = ("users", "categories")
CONTENT_COLUMNS = ("grid_rows", *LINK_COLUMNS)


def content_selectors(layout: SiteLayout = DEFAULT_LAYOUT) -> dict[str, Selector]:
    """Return the available admin page selectors, keyed by output column name."""
    return {
        "grid_rows": TableRows(row_id=layout.grid_row_id),
        "users": ContainerItems(container_id=layout.users_container_id),
        "categories": ContainerItems(container_id=layout.categories_container_id),
        "element_ids": ElementIds(),
    }


def is_ready() -> Column:
    """Return whether the row's ``status`` is ready, meaning that its page is usable."""
    return F.col("status") == READY


def member_ids() -> Column:
    """Return the distinct, non-empty ids in a page's ``users`` column."""
    return F.array_remove(F.array_distinct("users.item_value"), "")


def filter_by_kind(
    captures: DataFrame, *kinds: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Filter captures to the given page kinds: listing, detail or both."""
    return captures.filter(
        reduce(operator.or_, (is_page_kind(kind, layout) for kind in kinds))
    )


def flag_login_redirects(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add ``login_redirect``: whether the browser was redirected to the login host."""
    if "final_url" not in captures.columns:
        return captures.withColumn("login_redirect", F.lit(False))
    is_login_url = F.col("final_url").contains(layout.login_host)
    return captures.withColumn("login_redirect", F.coalesce(is_login_url, F.lit(False)))


def latest_captures(
    captures: DataFrame, order: Sequence[str] = CAPTURE_ORDER
) -> DataFrame:
    """Return the latest capture per URL regardless of status, with no fallback to older ones."""
    return last_per_key(captures, ["url"], order)


def inspect_html(
    pages: DataFrame,
    content: Sequence[str],
    layout: SiteLayout,
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Replace ``html`` with the ``content`` columns and the flags used by :func:`with_status`."""
    available = content_selectors(layout)
    selectors = {name: available[name] for name in content} | {
        "has_grid": HasElement(layout.grid_row_id),
        "has_users": HasElement(layout.users_container_id),
    }
    return parse_pages(pages, selectors, newest_by)


def with_status(parsed_pages: DataFrame, layout: SiteLayout) -> DataFrame:
    """Derive ``status`` from ``login_redirect`` and the flags added by :func:`inspect_html`.

    A listing page is loaded if an element has the grid row id, and a detail page if an element has
    the users container id. ``CONTENT_COLUMNS`` are set to null unless the status is ready.
    """
    kind = page_kind(layout)
    status = (
        F.when(F.expr("has_grid is null and parse_failed is not true"), MISSING_PAGE)
        .when(F.col("login_redirect"), LOGIN_REDIRECT)
        .when(F.col("parse_failed"), PARSE_ERROR)
        .when((kind == LISTING) & ~F.col("has_grid"), NOT_READY)
        .when((kind == DETAIL) & ~F.col("has_users"), NOT_READY)
        .otherwise(READY)
    )
    content_cols = [name for name in parsed_pages.columns if name in CONTENT_COLUMNS]
    return (
        parsed_pages.withColumn("status", status)
        .withColumns({name: F.when(is_ready(), F.col(name)) for name in content_cols})
        .drop("has_grid", "has_users", "parse_failed")
    )


def read_pages(
    captures: DataFrame,
    content: Sequence[str] = (),
    layout: SiteLayout = DEFAULT_LAYOUT,
    extra_cols: Sequence[str] = CAPTURE_ORDER,
    newest_by: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Parse captures into ``url``, ``extra_cols``, ``login_redirect``, ``content`` and ``status``.

    No shuffle is needed, so this also works on streaming DataFrames. Redelivered captures are
    deduplicated only within each Arrow batch, so duplicates may remain across batches.
    """
    pages = flag_login_redirects(captures, layout).select(
        "url", *extra_cols, "login_redirect", "html"
    )
    return with_status(inspect_html(pages, content, layout, newest_by), layout)


def page_readiness(
    captures: DataFrame,
    content: Sequence[str] = (),
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Deduplicate :func:`read_pages` output by ``page_id`` and add page kind, site and group."""
    pages = read_pages(captures, content, layout).dropDuplicates(["page_id"])
    return pages.withColumns(parse_page_url(layout))


def latest_pages(
    captures: DataFrame,
    content: Sequence[str] = CONTENT_COLUMNS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each URL's latest page as ``url, fetched_at, page_id``, ``content`` and ``status``."""
    pages = read_pages(captures, content, layout, newest_by=("url", *CAPTURE_ORDER))
    return latest_captures(pages.drop("login_redirect"))
