"""Late materialization for Parquet: select rows by narrow columns, then fetch them in full."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.scaling.joins import apply_bloom_filter

ROW_ADDRESS_SCHEMA = "file string, row_index bigint"
# At 16 bytes per row, this many addresses are still cheap to broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def row_address() -> tuple[Column, Column]:
    """Return the ``file`` and ``row_index`` columns for a batch or streaming Parquet scan."""
    metadata = F.col("_metadata")
    return metadata["file_path"].alias("file"), metadata["row_index"].alias("row_index")


def fetch_rows(
    addresses: DataFrame, schema: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Read the rows at the given addresses, opening only the files that contain them.

    Rows are filtered at the scan without a shuffle. If there are too many addresses to broadcast,
    only the requested rows and a few Bloom filter false positives are shuffled for the join.
    """
    # Collecting is safe: the driver already holds the name of every file that Spark reads.
    counts_by_file = dict(addresses.groupBy("file").count().collect())
    source_df = addresses.sparkSession.read.schema(schema).parquet(
        *map(_to_literal_path, counts_by_file)
    )
    address = F.struct(F.xxhash64("file"), "row_index").alias("address")
    rows = source_df.select("*", *row_address()).select(*source_df.columns, address)
    lookup_keys = addresses.select(address)
    if sum(counts_by_file.values()) <= max_broadcast_rows:
        lookup_keys = F.broadcast(lookup_keys)
    else:
        rows = apply_bloom_filter(rows, lookup_keys, "address")
    return rows.join(lookup_keys, "address", "left_semi").drop("address")


def _to_literal_path(uri: str) -> str:
    """Percent-decode a URI and escape its glob characters, so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
