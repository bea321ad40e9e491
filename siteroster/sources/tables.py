"""Schemas and readers for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

_SHEET_ROW_SCHEMA = "run_id bigint, row_no int, site_url string"

SCHEMAS = {
    "sites": "entry_id bigint, raw_url string",
    "captures": (
        "page_id bigint, url string, html string, final_url string, "
        "fetched_at timestamp, received_at timestamp"
    ),
    "capture_feed": "line_id bigint, json_text string",
    "capture_files": "file_path string, file_bytes binary",
    "capture_manifest": "file_path string, url string, final_url string, fetched_at timestamp",
    "pages": "page_id bigint, url string, html string",
    "export_runs": "run_id bigint, site_url string, snapshot_name string, saved_at timestamp",
    "export_groups": (
        f"{_SHEET_ROW_SCHEMA}, group_uid string, group_name string, group_description string, "
        "ad_group string, last_synchronized string"
    ),
    "export_users": (
        f"{_SHEET_ROW_SCHEMA}, group_uid string, group_name string, user_uid string, user_name string"
    ),
    "export_categories": (
        f"{_SHEET_ROW_SCHEMA}, category_uid string, category_name string, "
        "group_uid string, group_name string"
    ),
    "membership_reviews": (
        "review_id bigint, site_url string, group_uid string, user_uid string, "
        "verdict string, reviewed_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the declared schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the site list from Parquet, or from a ``.txt`` file with one URL per line."""
    if path.endswith(".txt"):
        return spark.read.text(path).toDF("raw_url")
    return read_parquet(spark, path, "sites")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data folder."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
