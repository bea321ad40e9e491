"""Batch jobs that read from input paths and write a new snapshot."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.text import or_empty
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import READY, is_ready
from siteroster.operators.errors import get_failed_pages
from siteroster.operators.links import sort_categories
from siteroster.operators.sites import validate_site_urls
from siteroster.plans.extraction import Extraction
from siteroster.sinks.datasets import read_dataset, write_dataset
from siteroster.sinks.sheets import (
    HEADERS,
    REPORT_HEADERS,
    sort_sheet_rows,
    write_site_sheets,
)
from siteroster.sinks.snapshots import BASE_NAME, Snapshot
from siteroster.sources.pool import CaptureSources, CapturePool
from siteroster.sources.tables import read_sites
from siteroster.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

SHEETS_FOLDER = "sheets"
REPORTS_FOLDER = "reports"


class InvalidSiteAddress(ValueError):
    """The address is not a valid site URL."""


class ListingUnavailable(Exception):
    """The site's group listing could not be read, so nothing was saved."""


@dataclass(frozen=True)
class OutputConfig:
    """Where and how a job saves its snapshot."""

    root: str
    """The parent folder of the snapshots."""
    base_name: str = BASE_NAME
    format: str = "parquet"
    """With ``csv``, the three sheets get headers and are sorted by site, then in sheet order."""
    run_id: str | None = None
    """Makes the job resumable: rerunning with the same ID completes the same snapshot."""
    on_saved: Callable[[str], None] = partial(log.info, "saved %s")
    """Called with each table's name after that table is committed."""


def extract_memberships(
    spark: SparkSession,
    sites: str,
    sources: CaptureSources,
    output: OutputConfig,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> Snapshot:
    """Save Users, Groups, Categories and errors for every site as one snapshot.

    Each page comes from the source with its latest capture, and invalid input records are written
    to the snapshot's ``quarantine`` folder. A resumable run skips tables it has already saved. It
    also checkpoints the site list and parsed pages, so a restart uses the same input even if the
    source data has since been modified or moved.
    """
    root = Folder(spark, output.root)
    existing = Snapshot.of_run(root, output.run_id)
    if existing and existing.is_complete:
        return existing
    # Reserve the snapshot name lazily so that a mistyped input path leaves no output behind.
    get_snapshot = cache(
        lambda: existing or Snapshot.claim(root, output.base_name, output.run_id)
    )

    def save_table(
        name: str, build_df: Callable[[], DataFrame], format: str = output.format
    ) -> Folder:
        if not (existing and (existing.folder / name).exists()):
            df = build_df()
            headers = HEADERS.get(name) if format == "csv" else None
            df = sort_sheet_rows(df) if headers else df
            write_dataset(df, get_snapshot().folder / name, format, headers)
            output.on_saved(name)
        return get_snapshot().folder / name

    pool = CapturePool(spark, sources, layout)
    if output.run_id:
        entries = read_dataset(
            save_table("_work/sites", lambda: read_sites(spark, sites), "parquet")
        )
        pages = read_dataset(
            save_table("_work/pages", partial(pool.latest_pages, entries), "parquet")
        )
    else:
        entries = read_sites(spark, sites)
        pages = materialize(pool.latest_pages(entries))
    for name, get_quarantined in pool.quarantine().items():
        save_table(f"quarantine/{name}", get_quarantined, "parquet")
    extraction = Extraction.of_pages(entries, pages, layout).materialized()
    write_tasks = (
        partial(save_table, "Users", lambda: extraction.users),
        partial(save_table, "Groups", lambda: extraction.groups),
        partial(
            save_table, "Categories", lambda: sort_categories(extraction.categories)
        ),
        partial(save_table, "errors", lambda: extraction.errors),
    )
    snapshot = get_snapshot()
    if output.run_id:
        # Write sequentially so that an interruption loses progress on one table, not all four.
        for task in write_tasks:
            task()
    else:
        run_concurrently(spark, *write_tasks)
    snapshot.mark_complete()
    return snapshot


def read_saved_rows(snapshot: Snapshot) -> DataFrame:
    """Union the four tables of an extraction snapshot, with one output row per saved row."""
    common_cols = ("site_url", "group_pos", "group_uid", "group_name", "item_pos")
    detail_cols_by_table = {
        "Groups": ("group_description", "ad_group", "last_synchronized"),
        "Users": ("user_uid", "user_name"),
        "Categories": ("category_uid", "category_name"),
        "errors": (or_empty("url"), "stage", "reason"),
    }
    tables = (
        snapshot.read(name).withColumns(
            {"relation": F.lit(name.lower()), "details": F.array(*detail_cols)}
        )
        for name, detail_cols in detail_cols_by_table.items()
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return unioned.select("relation", *common_cols, "details")


def export_site_sheets(
    spark: SparkSession,
    sites: str,
    sources: CaptureSources,
    root: str,
    base_name: str = BASE_NAME,
    layout: SiteLayout = DEFAULT_LAYOUT,
    reports: bool = True,
) -> Snapshot:
    """Save three CSV sheets for every site whose listing is ready, as a new snapshot.

    In addition to ``sheets``, ``reports`` contains one CSV file of failed groups per valid site,
    and ``errors`` contains the failures of all sites along with the invalid site URLs.
    """
    pool = CapturePool(spark, sources, layout)
    extraction = extract_from_pool(read_sites(spark, sites), pool)
    return _save_sheets(extraction, pool, Folder(spark, root), base_name, reports)


def extract_one_site(
    spark: SparkSession,
    address: str,
    sources: CaptureSources,
    root: str,
    base_name: str = BASE_NAME,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> Snapshot:
    """Export one raw site URL as :func:`export_site_sheets` does, and log each failed group.

    Raises :class:`InvalidSiteAddress` or :class:`ListingUnavailable` before anything is saved.
    """
    entry = spark.sql(
        "VALUES (0L, :address) AS entry(entry_id, raw_url)", {"address": address}
    )
    site = validate_site_urls(entry, layout).first()
    if not site.is_valid:
        raise InvalidSiteAddress(
            f"{address!r} is not a site address like {layout.site_form}"
        )

    pool = CapturePool(spark, replace(sources, url_prefix=site.site_url), layout)
    extraction = extract_from_pool(entry, pool)
    status = extraction.listings.select("status").first().status
    if status != READY:
        raise ListingUnavailable(f"cannot read the groups of {site.site_url}: {status}")

    snapshot = _save_sheets(
        extraction, pool, Folder(spark, root), base_name, reports=True
    )
    # Safe to collect: the result is bounded by the row count of a single listing page.
    for failure in get_failed_pages(extraction.requests).orderBy("group_pos").collect():
        log.warning(
            "group %r (%s) failed: %s",
            failure.group_name,
            failure.group_uid,
            failure.reason,
        )
    return snapshot


def extract_from_pool(entries: DataFrame, pool: CapturePool) -> Extraction:
    """Eagerly extract the listed sites, using each page's latest capture across all sources."""
    pages = materialize(pool.latest_pages(entries))
    return Extraction.of_pages(entries, pages, pool.layout).materialized()


def _save_sheets(
    extraction: Extraction,
    pool: CapturePool,
    root: Folder,
    base_name: str,
    reports: bool,
) -> Snapshot:
    snapshot = Snapshot.claim(root, base_name)
    tables = {
        "Users": extraction.users,
        "Groups": extraction.groups,
        "Categories": extraction.categories,
    }
    sites = extraction.listings
    folder = snapshot.folder
    write_tasks = [
        partial(
            write_site_sheets, sites.filter(is_ready()), tables, folder / SHEETS_FOLDER
        ),
        partial(write_dataset, extraction.errors, folder / "errors", "csv"),
    ]
    if reports:
        failures = {"Failures": get_failed_pages(extraction.requests)}
        target = folder / REPORTS_FOLDER
        write_tasks.append(
            partial(write_site_sheets, sites, failures, target, REPORT_HEADERS)
        )
    for name, get_quarantined in pool.quarantine().items():
        write_tasks.append(
            partial(write_dataset, get_quarantined(), folder / f"quarantine/{name}")
        )
    run_concurrently(pool.spark, *write_tasks)
    snapshot.mark_complete()
    return snapshot
