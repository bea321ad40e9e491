"""Queries that run individual extraction steps against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.functions.selectors import ContainerItems, TableRows
from siteroster.functions.text import sha256
from siteroster.functions.urls import DETAIL, LISTING
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators import captures, groups, html, links, sites
from siteroster.plans.extraction import Extraction
from siteroster.sources.archive import Archive
from siteroster.sources.tables import read_table, read_tables


def _build_extraction(
    spark: SparkSession, data_dir: str, layout: SiteLayout, *link_cols: str
) -> Extraction:
    return Extraction.lazy(
        *read_tables(spark, data_dir, "sites", "captures"), link_cols, layout
    )


def _get_latest_page_ids(
    spark: SparkSession, data_dir: str, kind: str, layout: SiteLayout
) -> DataFrame:
    """Return ``url, page_id`` for the latest captures of one page kind, without reading HTML."""
    captures_df = captures.filter_by_kind(
        read_table(spark, data_dir, "captures"), kind, layout=layout
    )
    return captures.latest_captures(
        captures_df.select("url", *captures.CAPTURE_ORDER)
    ).drop("fetched_at")


def normalize_site_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw site URL with its normalized form."""
    return sites.normalize_site_urls(read_table(spark, data_dir, "sites"))


def validate_site_urls(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Normalize each raw site URL and flag whether it is valid."""
    return sites.validate_site_urls(read_table(spark, data_dir, "sites"), layout).drop(
        "raw_url"
    )


def listing_requests(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List the listing page to crawl for every valid site, with its latest capture if any."""
    requests = sites.listing_requests(read_table(spark, data_dir, "sites"), layout)
    joined = requests.join(
        _get_latest_page_ids(spark, data_dir, LISTING, layout), "url", "left"
    )
    return joined.select("site_url", "url", "entry_count", "page_id")


def detail_requests(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List the detail page to crawl for every listed group, with its latest capture if any."""
    requests = groups.detail_requests(
        _build_extraction(spark, data_dir, layout).groups, layout
    )
    joined = requests.join(
        _get_latest_page_ids(spark, data_dir, DETAIL, layout), "url", "left"
    )
    return joined.select("site_url", "group_pos", "group_uid", "url", "page_id")


def latest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the newest capture of every URL, and count the URL's captures."""
    metadata = F.struct(
        "page_id", "fetched_at", "final_url", sha256("html").alias("html_sha256")
    )
    return (
        read_table(spark, data_dir, "captures")
        .select("url", *captures.CAPTURE_ORDER, metadata.alias("capture"))
        .groupBy("url")
        .agg(
            F.max_by("capture", F.struct(*captures.CAPTURE_ORDER)).alias("latest"),
            F.count_distinct("page_id").alias("capture_count"),
        )
        .select("url", "latest.*", "capture_count")
    )


def flag_login_redirects(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Flag captures that were redirected to the login host, without reading HTML."""
    captures_df = (
        read_table(spark, data_dir, "captures")
        .select("page_id", "url", "final_url")
        .distinct()
    )
    return captures.flag_login_redirects(captures_df, layout)


def page_readiness(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Identify the page behind each capture and report its load status."""
    pages = captures.page_readiness(
        read_table(spark, data_dir, "captures"), layout=layout
    )
    return pages.select(
        "page_id", "kind", "site_url", "group_uid", "login_redirect", "status"
    )


def html_table_rows(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the ID and cell text of every grid row in every capture."""
    grid_selector = captures.content_selectors(layout)["grid_rows"]
    return html.html_table_rows(read_table(spark, data_dir, "captures"), grid_selector)


def html_container_items(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the items of the users and categories lists in every capture."""
    selectors = captures.content_selectors(layout)
    containers = {name: selectors[name] for name in ("users", "categories")}
    return html.html_container_items(
        read_table(spark, data_dir, "captures"), containers
    )


def web_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per list from generic web pages, using the grid row parser."""
    list_selector = TableRows(row_tag="ul", cell_tag="li")
    pages = read_table(spark, data_dir, "pages")
    return html.html_table_rows(pages, list_selector, redelivered=False).drop("row_key")


def web_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation links from generic web pages, using the container item parser."""
    menu_selector = ContainerItems(
        container_tag="nav", item_tag="a", value_attribute="href"
    )
    pages = read_table(spark, data_dir, "pages")
    return html.html_container_items(
        pages, {"menu": menu_selector}, redelivered=False
    ).drop("container")


def attach_pages(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Join every page request in the extraction to its matching capture."""
    extraction = Extraction.run(
        *read_tables(spark, data_dir, "sites", "captures"), (), layout
    )
    return extraction.requests.select(
        "site_url", "kind", "group_pos", "url", "page_id", "fetched_at", "status"
    )


def filter_grid_rows(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the grid rows that describe a group, with all of their cells."""
    return groups.filter_grid_rows(
        groups.grid_rows(_build_extraction(spark, data_dir, layout).listings)
    )


def rejected_grid_rows(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return rejected grid rows with the reason, to help investigate missing groups."""
    listings = _build_extraction(spark, data_dir, layout).listings
    return groups.rejected_grid_rows(groups.grid_rows(listings))


def extract_groups(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the security groups of all sites."""
    return _build_extraction(spark, data_dir, layout).groups


def group_users(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the group memberships of all sites."""
    return _build_extraction(spark, data_dir, layout, "users").users


def group_categories(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract each group's categories, numbered within the site by category name."""
    return links.sort_categories(
        _build_extraction(spark, data_dir, layout, "categories").categories
    )


def extraction_errors(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List the site entries and pages that failed extraction, with the reason."""
    return Extraction.run(
        *read_tables(spark, data_dir, "sites", "captures"), (), layout
    ).errors


def sort_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the Categories rows of each site's current export by category name."""
    return links.sort_categories(
        Archive.read(spark, data_dir).current().categories, ["row_no"]
    )


def source_order(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Number each site's Users rows in source page order."""
    return links.source_order(group_users(spark, data_dir, layout))
