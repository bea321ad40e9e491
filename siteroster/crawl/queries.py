"""Named queries that run the crawl reports over the tables in a data folder."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from siteroster.crawl import coverage, faults, history
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.plans.extraction import Extraction
from siteroster.sources.tables import read_table, read_tables
from siteroster.workspace import new_temp_path

AS_OF_TIMESTAMPS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (8, 15, 22))


def site_extraction_summary(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Summarize extraction completeness and freshness for each site."""
    extraction = Extraction.run(
        *read_tables(spark, data_dir, "sites", "captures"), layout=layout
    )
    return coverage.site_extraction_summary(extraction)


def recapture_queue(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build a per-tenant queue of required pages that failed or are over two weeks old."""
    sites, captures = read_tables(spark, data_dir, "sites", "captures")
    return coverage.recapture_queue(
        Extraction.run(sites, captures, (), layout), captures
    )


def unrequested_captures(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find captured pages that the extraction never requests and report their storage usage."""
    sites, captures = read_tables(spark, data_dir, "sites", "captures")
    extraction = Extraction.lazy(sites, captures, layout=layout)
    return coverage.unrequested_captures(extraction, captures, layout)


def login_outages(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find the periods during which a site's crawler was logged out."""
    return faults.login_outages(read_table(spark, data_dir, "captures"), layout)


def selector_drift(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List the element IDs on pages that never became ready, to detect renamed controls."""
    return faults.selector_drift(read_table(spark, data_dir, "captures"), layout)


def last_good_users(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract users from each page's latest ready capture, skipping failed recaptures."""
    return history.last_good_users(
        *read_tables(spark, data_dir, "sites", "captures"), layout
    )


def users_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = AS_OF_TIMESTAMPS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Rebuild the Users relation as it would have been extracted at each given timestamp."""
    return history.users_as_of(
        *read_tables(spark, data_dir, "sites", "captures"), timestamps, layout
    )


def capture_member_changes(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List the users added to or removed from each group between consecutive captures."""
    return history.capture_member_changes(
        read_table(spark, data_dir, "captures"), layout
    )


def compact_captures(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write a captures table without consecutive duplicates and list the retained captures."""
    captures = read_table(spark, data_dir, "captures")
    root = new_temp_path(spark, "compacted")
    return history.compact_captures(captures, root, layout=layout).read("series")
