"""End-to-end jobs that run on the tables in a data directory.

Each job writes to a new path in the shared workspace and returns the saved output.
"""

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.urls import extract_tenant
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.groups import GROUP_FIELDS
from siteroster.plans import archiving, jobs, merge
from siteroster.plans.extraction import Extraction
from siteroster.plans.incremental import IncrementalUsers, compute_site_sizes
from siteroster.plans.publish import CurrentExports
from siteroster.scaling.joins import skew_join
from siteroster.sinks.sheets import HEADERS, read_site_sheets
from siteroster.sources.archive import RUN_KEY, Archive
from siteroster.sources.pool import CaptureSources
from siteroster.sources.tables import read_parquet, read_tables, table_path
from siteroster.workspace import new_temp_path


def _get_capture_sources(data_dir: str) -> CaptureSources:
    return CaptureSources(table_path(data_dir, "captures"))


def _run_extraction(
    spark: SparkSession, data_dir: str, sources: CaptureSources, layout: SiteLayout
) -> DataFrame:
    sites = table_path(data_dir, "sites")
    output = jobs.OutputConfig(new_temp_path(spark, "extraction"))
    return jobs.read_saved_rows(
        jobs.extract_memberships(spark, sites, sources, output, layout)
    )


def extract_memberships(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract and save Users, Groups, Categories and errors for all sites; return the rows."""
    return _run_extraction(spark, data_dir, _get_capture_sources(data_dir), layout)


def extract_from_files(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Run the full extraction on raw HTML files and their manifest; return the saved rows."""
    file_sources = replace(CaptureSources.of_folder(data_dir), captures=None, feed=None)
    return _run_extraction(spark, data_dir, file_sources, layout)


def extract_all_sources(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Run the full extraction on all three crawlers' combined output; return the saved rows."""
    return _run_extraction(spark, data_dir, CaptureSources.of_folder(data_dir), layout)


def resume_extraction(
    spark: SparkSession,
    data_dir: str,
    stop_after: str = "Groups",
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Simulate a recovery: interrupt the extraction, restart it twice and return the saved rows."""

    def inject_failure(table_name: str) -> None:
        if table_name == stop_after:
            raise InterruptedError(f"stopped after {table_name}")

    sites = table_path(data_dir, "sites")
    sources = _get_capture_sources(data_dir)
    run_job = partial(jobs.extract_memberships, spark, sites, sources, layout=layout)
    output = jobs.OutputConfig(new_temp_path(spark, "extraction"), run_id="rehearsal")
    with suppress(InterruptedError):
        run_job(replace(output, on_saved=inject_failure))
    run_job(output)
    return jobs.read_saved_rows(run_job(output))


def export_site_sheets(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write each site's three CSV sheets to its own folder and read the records back."""
    sites = table_path(data_dir, "sites")
    sources = _get_capture_sources(data_dir)
    root = new_temp_path(spark, "sheets")
    snapshot = jobs.export_site_sheets(
        spark, sites, sources, root, layout=layout, reports=False
    )
    return read_site_sheets(snapshot.part(jobs.SHEETS_FOLDER))


def deliver_pooled_sheets(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write each site's sheets and failure report from all sources and read the records back."""
    sites = table_path(data_dir, "sites")
    sources = CaptureSources.of_folder(data_dir)
    root = new_temp_path(spark, "delivery")
    snapshot = jobs.export_site_sheets(spark, sites, sources, root, layout=layout)
    sheets_dir, reports_dir = map(
        snapshot.part, (jobs.SHEETS_FOLDER, jobs.REPORTS_FOLDER)
    )
    return read_site_sheets(sheets_dir).union(read_site_sheets(reports_dir))


def extract_one_site(
    spark: SparkSession,
    data_dir: str,
    address: str = " https://velmorra.sharepoint.example/sites/central// ",
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write and read back the sheets for a user-entered site URL; empty if its listing fails."""
    sources = _get_capture_sources(data_dir)
    root = new_temp_path(spark, "site")
    try:
        snapshot = jobs.extract_one_site(spark, address, sources, root, layout=layout)
    except jobs.ListingUnavailable as exc:
        jobs.log.warning("%s", exc)
        return spark.createDataFrame(
            [], "sheet string, line_no bigint, fields array<string>"
        )
    return (
        read_site_sheets(snapshot.part(jobs.SHEETS_FOLDER))
        .filter("line_no > 0")
        .drop("site_url")
    )


def archive_extraction(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Append the extraction to the archive as new runs and return their sheet rows."""
    sites = table_path(data_dir, "sites")
    sources = _get_capture_sources(data_dir)
    now = datetime.now(UTC)
    output_path = new_temp_path(spark, "filings")
    archiving.archive_extraction(
        spark, sites, sources, data_dir, now, layout, filings=output_path
    )

    archive = Archive.read(spark, data_dir, output_path)
    appended = archive.only(archive.runs.filter(F.col("saved_at") == now))
    sheet_dfs = (
        df.select(*RUN_KEY, F.lit(sheet), "row_no", F.array(*HEADERS[sheet]))
        for sheet, df in appended.sheets.items()
    )
    records = reduce(DataFrame.union, sheet_dfs).toDF(
        *RUN_KEY, "sheet", "row_no", "fields"
    )
    return skew_join(appended.runs.drop("saved_at"), records, RUN_KEY)


def merge_groups(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Merge the extracted groups into the latest export and return each row's merge outcome."""
    table = merge.groups_table(Folder(spark, new_temp_path(spark, "groups")))
    table.apply(
        "exported", Archive.read(spark, data_dir).current().listed_groups(*GROUP_FIELDS)
    )
    extraction = Extraction.lazy(
        *read_tables(spark, data_dir, "sites", "captures"), layout=layout
    )
    return merge.merge_groups(table, extraction, "extracted")


def merge_memberships(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Merge the extracted memberships into the latest export and return each row's outcome."""
    table = merge.memberships_table(Folder(spark, new_temp_path(spark, "memberships")))
    exported_users = Archive.read(spark, data_dir).current().users
    table.apply("exported", merge.deduplicate_memberships(exported_users, ["row_no"]))
    sites, captures = read_tables(spark, data_dir, "sites", "captures")
    extraction = Extraction.run(sites, captures, ["users"], layout)
    return merge.merge_memberships(table, extraction, "extracted")


def publish_current_exports(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Load all runs in out-of-order batches, publish the tables and return row counts per site."""
    archive = Archive.read(spark, data_dir)
    exports = CurrentExports(Folder(spark, new_temp_path(spark, "exports")))
    for batch_id in range(num_batches):
        runs = archive.runs.filter(
            F.pmod(F.xxhash64("run_id"), F.lit(num_batches)) == batch_id
        )
        exports.load(str(batch_id), archive.only(runs))
    database = f"exports_{uuid.uuid4().hex}"
    exports.publish(database)

    sites = spark.table(f"{database}.runs").select(
        "site_url", extract_tenant(), "run_id", "saved_at"
    )
    count_cols = {
        "users": "user_rows",
        "groups": "group_rows",
        "categories": "category_rows",
    }
    for table, count_col in count_cols.items():
        row_counts = spark.table(f"{database}.{table}").groupBy("site_url").count()
        sites = sites.join(
            row_counts.withColumnRenamed("count", count_col), "site_url", "left"
        )
    return sites.fillna(0, list(count_cols.values()))
