"""Write and read each site's Users, Groups and Categories as human-readable CSV sheets.

    FOLDER/site=TENANT.NAME.DIGEST/sheet=Users/part-*.csv
    FOLDER/_index/sites    maps each site folder to its site URL

A sheet's folder always contains all of its records. They are written to a single file unless they
exceed the spreadsheet row limit. In that case they are split across several files, ordered by the
numbers in the file names, and each file starts with the header.

Every site produces several small files. Spark's built-in writer and reader would commit and list
each one on the driver, so tasks access the files directly when PyArrow supports the file system.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siteroster.folders import Folder
from siteroster.functions import sheet_files
from siteroster.functions.text import sha256
from siteroster.functions.urls import extract_tenant
from siteroster.operators.links import SOURCE_ORDER
from siteroster.scaling.joins import skew_join, repartition_without_coalescing
from siteroster.scaling.ordering import with_position
from siteroster.sinks.datasets import (
    csv_line,
    csv_reader,
    csv_writer,
    read_dataset,
    write_dataset,
)
from siteroster.workspace import materialize, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sheet_files)

# Column name to CSV header mapping for each sheet, in column order.
HEADERS = {
    "Users": {
        "group_uid": "Group UID",
        "group_name": "Group Name",
        "user_uid": "User UID",
        "user_name": "User Name",
    },
    "Groups": {
        "group_uid": "Group UID",
        "group_name": "Group Name",
        "group_description": "Group Description",
        "ad_group": "AD Group",
        "last_synchronized": "Last Synchronized",
    },
    "Categories": {
        "category_uid": "Category UID",
        "category_name": "Category Name",
        "group_uid": "Group UID",
        "group_name": "Group Name",
    },
}

# The same mapping for a site's report of failed pages.
REPORT_HEADERS = {
    "Failures": {
        "stage": "Stage",
        "group_uid": "Group UID",
        "group_name": "Group Name",
        "url": "URL",
        "reason": "Reason",
    },
}

RECORDS_PER_FILE = 1_000_000

# One sort order works for every sheet, since a column missing from a sheet is null in all its rows.
_RECORD_ORDER = ("category_name", *SOURCE_ORDER)
_MAX_COLUMNS = max(map(len, (HEADERS | REPORT_HEADERS).values()))
_INDEX_PATH = "_index/sites"
_SHEET_KEY = ("site_url", "sheet")
_FILE_KEY = ("site", "sheet", "file")
# On a local disk, Hadoop would write a hidden checksum file per sheet, doubling the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _site_folder_name() -> Column:
    """Build a short, readable folder name that is unique even on case-insensitive file systems."""
    name = F.regexp_extract("site_url", r"(?s)\A(?:.*/)?([^/]*+)/\z", 1)
    label = F.concat_ws(".", extract_tenant(), name)
    digest = F.left(sha256("site_url"), F.lit(32))
    return F.concat_ws(".", F.left(label, F.lit(80)), digest).alias("site")


def sort_sheet_rows(rows: DataFrame) -> DataFrame:
    """Sort one sheet's rows by site, then in the order they appear in the site's sheet."""
    return rows.orderBy(
        "site_url", *(name for name in _RECORD_ORDER if name in rows.columns)
    )


def write_site_sheets(
    sites: DataFrame,
    tables: Mapping[str, DataFrame],
    folder: Folder,
    sheets: Mapping[str, Mapping[str, str]] = HEADERS,
    records_per_file: int = RECORDS_PER_FILE,
    order: Sequence[str] = _RECORD_ORDER,
) -> None:
    """Write the ``sheets`` for each ``site_url`` in ``sites``. Empty sheets get only a header."""
    all_records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (tables[sheet].withColumn("sheet", F.lit(sheet)) for sheet in sheets),
    )
    order = [name for name in order if name in all_records.columns]
    records, overflow_files = _assign_records_to_files(
        all_records, order, records_per_file
    )
    # Header rows have a null sort key, so they sort before all records.
    sort_key = F.struct(F.lit(0), *order).alias("record")

    def write(attempt_folder: Folder) -> None:
        write_dataset(
            sites.select(_site_folder_name(), "site_url"), attempt_folder / _INDEX_PATH
        )
        first_files = read_dataset(attempt_folder / _INDEX_PATH).select(
            "site", F.lit(0)
        )
        dfs_by_column_count = defaultdict(list)
        for sheet, headers in sheets.items():
            in_sheet = F.col("sheet") == sheet
            data_rows = records.where(in_sheet).select(
                _site_folder_name(), "file", sort_key, *headers
            )
            files = (
                overflow_files.where(in_sheet)
                .select(_site_folder_name(), "file")
                .union(first_files)
            )
            header_rows = files.select("*", F.lit(None), *map(F.lit, headers.values()))
            dfs_by_column_count[len(headers)].append(
                data_rows.union(header_rows).withColumn("sheet", F.lit(sheet))
            )
        for sheet_dfs in dfs_by_column_count.values():
            lines = reduce(DataFrame.union, sheet_dfs)
            if attempt_folder.is_open_to_arrow():
                _save_directly(lines, attempt_folder)
            else:
                _save_through_hadoop(lines, attempt_folder, records_per_file)

    folder.fill(write)


def _assign_records_to_files(
    records: DataFrame, order: Sequence[str], records_per_file: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records with a ``file`` index, and each sheet's overflow files (after the first).

    Each file is sorted by the task that writes it, so only multi-file sheets need row numbers.
    """
    oversized_counts = (
        records.groupBy(*_SHEET_KEY).count().where(F.col("count") > records_per_file)
    )
    large_sheets = stage(oversized_counts)
    last_file = F.floor((F.col("count") - 1) / records_per_file)
    overflow_files = large_sheets.select(
        *_SHEET_KEY, F.explode(F.sequence(F.lit(1), last_file)).alias("file")
    )
    single_file_records = records.withColumn("file", F.lit(0).cast("bigint"))
    if large_sheets.isEmpty():
        return single_file_records, overflow_files
    large_sheet_records = skew_join(records, large_sheets, _SHEET_KEY, "left_semi")
    numbered = with_position(large_sheet_records, "file", _SHEET_KEY, order)
    multi_file_records = materialize(
        numbered.withColumn("file", F.floor(F.col("file") / records_per_file))
    )
    return (
        skew_join(
            single_file_records, large_sheets, _SHEET_KEY, "left_anti"
        ).unionByName(multi_file_records),
        overflow_files,
    )


def _save_directly(lines: DataFrame, folder: Folder) -> None:
    line = csv_line(*lines.drop(*_FILE_KEY, "record").columns).alias("line")
    ordered = (
        repartition_without_coalescing(lines, _FILE_KEY)
        .sortWithinPartitions(*_FILE_KEY, "record")
        .select(*_FILE_KEY, line)
    )
    write = partial(sheet_files.write_files, uri=folder.arrow_uri())
    ordered.mapInArrow(write, "site string").write.format("noop").mode("append").save()


def _save_through_hadoop(
    lines: DataFrame, folder: Folder, records_per_file: int
) -> None:
    num_partitions = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark numbers files by task, then within each task, so range partitioning keeps them in order.
    ordered = lines.repartitionByRange(num_partitions, *_FILE_KEY).sortWithinPartitions(
        *_FILE_KEY, "record"
    )
    writer = (
        csv_writer(ordered.drop("file", "record"))
        .partitionBy("site", "sheet")
        .mode("append")
    )
    writer.save(
        folder.path, maxRecordsPerFile=1 + records_per_file, **_NO_CHECKSUM_OPTIONS
    )


def _load_directly(folder: Folder, sites: DataFrame) -> DataFrame:
    uri = folder.arrow_uri()
    files = repartition_without_coalescing(sites, ["site"]).mapInArrow(
        partial(sheet_files.list_files, uri=uri),
        from_arrow_schema(sheet_files.FILES_SCHEMA),
    )
    return repartition_without_coalescing(files, files.columns).mapInArrow(
        partial(sheet_files.read_files, uri=uri),
        from_arrow_schema(sheet_files.RECORDS_SCHEMA),
    )


def _load_through_hadoop(
    folder: Folder, sites: DataFrame, max_fields: int
) -> DataFrame:
    columns = [f"field_{i}" for i in range(max_fields)]
    schema = ", ".join(f"{name} string" for name in (*columns, "site", "sheet"))
    # Each file is read sequentially by a single task, so its generated ids are consecutive.
    row_id = F.monotonically_increasing_id().alias("read_at")
    lines = stage(
        csv_reader(folder.spark)
        .load(folder.path, schema=schema)
        .select(
            "site",
            "sheet",
            "_metadata.file_name",
            row_id,
            F.array(*columns).alias("fields"),
        )
    )
    file_key = ("site", "sheet", "file_name")
    header_offsets = (
        lines.groupBy(*file_key)
        .agg(F.min("read_at").alias("header_at"))
        .join(sites, "site")
    )
    return skew_join(lines, header_offsets, file_key).withColumn(
        "read_at", F.expr("read_at - header_at")
    )


def read_site_sheets(folder: Folder, max_fields: int = _MAX_COLUMNS) -> DataFrame:
    """Read records as ``site_url, sheet, line_no, fields``, numbered in file order (header = 0)."""
    sites = read_dataset(folder / _INDEX_PATH)
    if folder.is_open_to_arrow():
        loaded = _load_directly(folder, sites)
    else:
        loaded = _load_through_hadoop(folder, sites, max_fields)
    file_key = (*_SHEET_KEY, "file_name")
    file_order = (
        F.regexp_extract("file_name", r"part-(\d+)-.*c(\d+)\.csv", group).cast("int")
        for group in (1, 2)
    )
    fields = F.array_compact(F.slice("fields", 1, max_fields)).alias("fields")
    # With a checkpoint, Spark would estimate the lines at the size of the index and broadcast them.
    lines = stage(loaded.select(*file_key, "read_at", fields))
    running_total = F.sum("records").over(
        Window.partitionBy(*_SHEET_KEY).orderBy(*file_order)
    )
    # Only the overflow files of large sheets need an offset, so the join avoids shuffling the lines.
    file_offsets = stage(
        lines.groupBy(*file_key)
        .agg(F.max("read_at").alias("records"))
        .select(*file_key, (running_total - F.col("records")).alias("earlier"))
        .where("earlier > 0")
    )
    return (
        skew_join(lines, file_offsets, file_key, "left")
        .where("read_at > 0 or earlier is null")
        .selectExpr(*_SHEET_KEY, "zeroifnull(earlier) + read_at as line_no", "fields")
    )
