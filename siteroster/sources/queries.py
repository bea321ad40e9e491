"""Queries that run the capture readers against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.functions.text import sha256
from siteroster.plans import intake
from siteroster.sources.files import OK
from siteroster.sources.pool import CaptureSources
from siteroster.sources.tables import table_path
from siteroster.workspace import new_temp_path


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct captures from all three sources in a common schema, with HTML sizes."""
    captures = CaptureSources.of_folder(data_dir).scan(spark)
    return (
        captures.withColumn("html_bytes", F.octet_length("html"))
        .drop("trust", "html")
        .distinct()
    )


def scan_json_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines feed into capture and quarantine tables; report each line's outcome."""
    feed_path = table_path(data_dir, "capture_feed")
    snapshot = intake.load_feed(spark, feed_path, new_temp_path(spark, "feed"))
    accepted = snapshot.read("captures").select(
        "line_id",
        F.lit(True).alias("accepted"),
        "page_id",
        "url",
        "final_url",
        "fetched_at",
        sha256("html").alias("html_sha256"),
    )
    rejected = snapshot.read("quarantine").select(
        "line_id", F.lit(False).alias("accepted")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def scan_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw HTML files into capture and quarantine tables; report each file's outcome."""
    files_path, manifest_path = (
        table_path(data_dir, name) for name in ("capture_files", "capture_manifest")
    )
    snapshot = intake.load_files(
        spark, files_path, manifest_path, new_temp_path(spark, "files")
    )
    loaded = snapshot.read("captures").withColumns(
        {
            "outcome": F.lit(OK),
            "html_length": F.length("html"),
            "html_sha256": sha256("html"),
        }
    )
    metadata = loaded.drop("page_id", "html", "received_at")
    return metadata.unionByName(snapshot.read("quarantine"), allowMissingColumns=True)
