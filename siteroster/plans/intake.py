"""Jobs that ingest external crawler output into a capture table and quarantine invalid records.

The output table has every column of ``captures``, with ``received_at`` set to the ingestion time,
and also records the source line or file of each row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.sinks.snapshots import BASE_NAME, Snapshot, write_snapshot
from siteroster.sources.feed import (
    accepted_captures,
    parse_feed,
    read_feed,
    rejected_lines,
)
from siteroster.sources.files import OK, RawFiles
from siteroster.sources.tables import read_parquet
from siteroster.workspace import materialize


def load_feed(
    spark: SparkSession, feed_path: str, root: str, base_name: str = BASE_NAME
) -> Snapshot:
    """Write valid JSON lines to ``captures`` and invalid lines, unmodified, to ``quarantine``."""
    parsed = parse_feed(read_feed(spark, feed_path))
    return _save_valid_and_quarantined(
        parsed, accepted_captures, rejected_lines, Folder(spark, root), base_name
    )


def load_files(
    spark: SparkSession,
    files_path: str,
    manifest_path: str,
    root: str,
    base_name: str = BASE_NAME,
) -> Snapshot:
    """Write valid files to ``captures`` and the outcome of every other path to ``quarantine``.

    A file's ``page_id`` is a hash of its path, so reloading it counts as a redelivery.
    """
    manifest = read_parquet(spark, manifest_path, "capture_manifest")
    is_ok = F.col("outcome") == OK
    page_id = F.xxhash64("file_path").alias("page_id")
    return _save_valid_and_quarantined(
        RawFiles.at(spark, files_path).checked(manifest),
        lambda df: df.filter(is_ok).select(page_id, "*").drop("outcome"),
        lambda df: df.filter(~is_ok).drop("html"),
        Folder(spark, root),
        base_name,
    )


def _save_valid_and_quarantined(
    validated: DataFrame,
    select_valid: Callable[[DataFrame], DataFrame],
    select_invalid: Callable[[DataFrame], DataFrame],
    root: Folder,
    base_name: str,
) -> Snapshot:
    """Write the valid and invalid records, reading and validating the input only once."""
    validated = materialize(validated)
    captures = select_valid(validated).withColumn("received_at", F.current_timestamp())
    return write_snapshot(
        {"captures": captures, "quarantine": select_invalid(validated)}, root, base_name
    )
