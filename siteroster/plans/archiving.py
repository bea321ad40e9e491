"""Commit a new extraction to the export archive used by the access reviews."""

import re
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteroster.folders import Folder
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import is_ready
from siteroster.operators.links import sort_categories, source_order
from siteroster.plans.extraction import Extraction
from siteroster.plans.jobs import extract_from_pool
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import with_position
from siteroster.sinks.datasets import write_dataset
from siteroster.sinks.snapshots import BASE_NAME, next_snapshot_names
from siteroster.sources.archive import COMMIT_PREFIX, Archive, get_commits_folder
from siteroster.sources.pool import CaptureSources, CapturePool
from siteroster.sources.tables import SCHEMAS, read_sites, table_path
from siteroster.workspace import materialize


def archive_extraction(
    spark: SparkSession,
    sites_path: str,
    sources: CaptureSources,
    data_dir: str,
    saved_at: datetime,
    layout: SiteLayout = DEFAULT_LAYOUT,
    name: str | None = None,
    filings: str | None = None,
) -> Folder:
    """Extract all sites and commit one run per site to a new or existing archive in ``data_dir``.

    The runs, their sheets and the extraction's ``errors`` are committed atomically as a new folder,
    which is returned; the archive's base tables are not modified. The folder is named after
    ``name``, defaulting to ``saved_at``, and the call is a no-op if it already exists. Concurrent
    writers are not supported.
    """
    name = name or f"{saved_at.astimezone(UTC):%Y%m%dT%H%M%S%fZ}"
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"a filing's name has only letters, digits, '_' and '-': {name!r}"
        )
    commits_root = get_commits_folder(spark, data_dir, filings)
    commit_folder = commits_root / f"{COMMIT_PREFIX}{name}"
    if commit_folder.exists():
        return commit_folder
    extraction = extract_from_pool(
        read_sites(spark, sites_path), CapturePool(spark, sources, layout)
    )
    commits_root.create()
    new_runs = build_new_runs(
        extraction, Archive.read(spark, data_dir, filings), saved_at
    )

    def write_tables(staging_folder: Folder) -> None:
        for table_name, df in new_runs.tables.items():
            conformed_df = df.to(StructType.fromDDL(SCHEMAS[table_name]))
            conformed_df.write.parquet(table_path(staging_folder.path, table_name))
        run_ids = new_runs.runs.select("site_url", "run_id")
        errors = skew_join(extraction.errors, run_ids, ["site_url"], "left")
        write_dataset(errors, staging_folder / "errors")

    commit_folder.fill(write_tables)
    return commit_folder


def build_new_runs(
    extraction: Extraction, archive: Archive, saved_at: datetime
) -> Archive:
    """Build one run per site with a ready listing, using the site's next available snapshot name.

    Run IDs continue from the maximum across all tables, so orphan rows left by an interrupted
    export are never attached to a new run.
    """
    used_ids = reduce(
        DataFrame.union, (df.select("run_id") for df in archive.tables.values())
    )
    first_id = used_ids.agg(F.zeroifnull(F.max("run_id")) + 1).first()[0]
    ready_sites = extraction.listings.filter(is_ready()).select("site_url")
    timestamped_sites = ready_sites.withColumn("saved_at", F.lit(saved_at))
    runs = materialize(
        with_position(
            timestamped_sites, "run_id", ["saved_at"], ["site_url"], start=first_id
        )
        .join(next_snapshot_names(archive.runs), "site_url", "left")
        .withColumn("snapshot_name", F.coalesce("next_name", F.lit(BASE_NAME)))
    )

    def to_archive_rows(df: DataFrame, position_col: str) -> DataFrame:
        numbered = df.withColumnRenamed(position_col, "row_no")
        return skew_join(numbered, runs.select("site_url", "run_id"), ["site_url"])

    return Archive(
        runs,
        to_archive_rows(source_order(extraction.groups), "source_pos"),
        to_archive_rows(source_order(extraction.users), "source_pos"),
        to_archive_rows(sort_categories(extraction.categories), "sort_pos"),
    )
