"""Run the writers on the tables in a data directory. Output goes to the shared workspace."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.sinks import datasets, snapshots
from siteroster.sinks.sheets import HEADERS
from siteroster.sources.archive import Archive
from siteroster.sources.tables import read_table
from siteroster.workspace import new_temp_path


def write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sites' current sheets as three CSV tables with sheet headers and read them back."""
    folder = Folder(spark, new_temp_path(spark, "tables"))
    sheets = Archive.read(spark, data_dir).current().sheets
    renamed_sheets = {
        name: df.withColumnsRenamed(HEADERS[name]) for name, df in sheets.items()
    }
    datasets.write_tables(renamed_sheets, folder, "csv")
    reloaded_dfs = (
        datasets.read_dataset(folder / name).select(
            F.lit(name).alias("sheet"),
            "site_url",
            "row_no",
            F.array(*headers.values()).alias("fields"),
        )
        for name, headers in HEADERS.items()
    )
    return reduce(DataFrame.union, reloaded_dfs)


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and profile three snapshots: the earliest runs, the current runs and an empty one.

    ``out`` and ``out_2`` are created beforehand, so the snapshots take the unused name between
    them and then continue the sequence.
    """
    root = Folder(spark, new_temp_path(spark, "snapshots"))
    for existing_name in ("out", "out_2"):
        (root / existing_name).create()
    archive = Archive.read(spark, data_dir)
    subsets = (
        archive.earliest(),
        archive.current(),
        archive.only(archive.runs.filter("false")),
    )
    saved_snapshots = [
        snapshots.write_snapshot(subset.sheets, root) for subset in subsets
    ]
    profiles = (
        _profile_sheet(snapshot.read(sheet)).select(
            F.lit(save_no).alias("save_no"),
            F.lit(sheet).alias("sheet"),
            F.lit(snapshot.folder.name).alias("snapshot_name"),
            "*",
        )
        for save_no, snapshot in enumerate(saved_snapshots, start=1)
        for sheet in HEADERS
    )
    return reduce(DataFrame.union, profiles)


def _profile_sheet(df: DataFrame) -> DataFrame:
    string_cols = [F.col(name) for name, dtype in df.dtypes if dtype == "string"]
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("site_url").alias("site_count"),
        sum(F.count_if(col.isNull()) for col in string_cols).alias("null_values"),
        sum(F.count_if(col == "") for col in string_cols).alias("empty_values"),
    )


def next_snapshot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next unused export name for each site, so no earlier export is overwritten."""
    return snapshots.next_snapshot_names(read_table(spark, data_dir, "export_runs"))
