"""Read captures from a flat folder of HTML files described by a manifest."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.scaling.joins import (
    apply_bloom_filter,
    broadcast_if_small,
    repartition_without_coalescing,
)
from siteroster.sources.tables import read_parquet
from siteroster.workspace import new_temp_path

# File outcomes in order of precedence: the first that applies is used.
UNLISTED = "unlisted"
MISSING_FILE = "missing_file"
BAD_ENCODING = "bad_encoding"
OK = "ok"

NAMES_AT_A_TIME = 50_000

_BYTES_PER_BATCH = 16 << 20
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class RawFiles:
    """Raw files stored in a flat folder or packed into a ``.parquet`` table.

    Spark's file source skips empty files and names such as ``_layouts.html``. Files in a folder
    are therefore opened directly by the tasks, after any join on their names.
    """

    _entries: DataFrame
    _folder_uri: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Eagerly list the files, skipping subfolders. Names are staged to shared storage in chunks."""
        if path.rstrip("/").endswith(".parquet"):
            return cls(read_parquet(spark, path, "capture_files"))
        folder = Folder(spark, path)
        listing = Folder(spark, new_temp_path(spark, "listing"))
        listing.create()
        names = folder.file_names()
        while chunk := list(islice(names, NAMES_AT_A_TIME)):
            chunk_df = spark.createDataFrame(pa.table({"file_path": chunk}))
            chunk_df.write.parquet(listing.path, mode="append")
        entries = spark.read.schema("file_path string").parquet(listing.path)
        return cls(entries, folder.arrow_uri())

    def contents(self, file_paths: DataFrame) -> DataFrame:
        """Return ``file_path, file_bytes`` for the files listed in ``file_paths``.

        For a folder, no other file is opened. A packed table is scanned with a Bloom filter, so
        the result may include a few false positives.
        """
        if self._folder_uri is None:
            return apply_bloom_filter(self._entries, file_paths, "file_path")
        return self._with_bytes(
            self._entries.join(file_paths, "file_path", "left_semi")
        )

    def described(self, manifest: DataFrame) -> DataFrame:
        """Return the distinct manifest rows with ``file_bytes``, which is null for missing files."""
        manifest_rows = manifest.distinct()
        present = self._with_bytes(
            broadcast_if_small(manifest_rows).join(self._entries, "file_path")
        )
        return present.unionByName(
            manifest_rows.join(self._entries, "file_path", "left_anti"), True
        )

    def unlisted(self, manifest: DataFrame) -> DataFrame:
        """Return ``file_path, file_bytes`` for the files that are not in the manifest."""
        manifest_paths = broadcast_if_small(manifest.select("file_path").distinct())
        return self._with_bytes(
            self._entries.join(manifest_paths, "file_path", "left_anti")
        )

    def checked(self, manifest: DataFrame) -> DataFrame:
        """Return one row per file in the folder or manifest, with ``outcome`` and, if ok, ``html``."""
        outcome = (
            F.when(F.isnull("url"), UNLISTED)
            .when(~F.is_valid_utf8(F.col("file_bytes").cast("string")), BAD_ENCODING)
            .otherwise(OK)
        )
        manifest_rows = manifest.distinct()
        missing = manifest_rows.join(self._entries, "file_path", "left_anti")
        present = broadcast_if_small(manifest_rows).join(
            self._entries, "file_path", "right"
        )
        return (
            self._with_bytes(present)
            .withColumn("outcome", outcome)
            .withColumn("html", F.when(F.col("outcome") == OK, decode_file_text()))
            .drop("file_bytes")
            .unionByName(missing.withColumn("outcome", F.lit(MISSING_FILE)), True)
        )

    def _with_bytes(self, entries: DataFrame) -> DataFrame:
        uri = self._folder_uri
        if uri is None:
            return entries

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, folder = FileSystem.from_uri(uri)
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for count, name in enumerate(batch["file_path"].to_pylist(), start=1):
                    with filesystem.open_input_stream(
                        f"{folder}/{name}", compression=None
                    ) as file:
                        buffer.append(file.read())
                    buffered_bytes += len(buffer[-1])
                    if buffered_bytes >= _BYTES_PER_BATCH or count == batch.num_rows:
                        rows = batch.slice(count - len(buffer), len(buffer))
                        yield rows.append_column(
                            "file_bytes", pa.array(buffer, pa.binary())
                        )
                        buffer, buffered_bytes = [], 0

        schema = entries.withColumn("file_bytes", F.lit(None).cast("binary")).schema
        return repartition_without_coalescing(entries, ["file_path"]).mapInArrow(
            read_files, schema
        )


def decode_file_text() -> Column:
    """Decode ``file_bytes`` as text, stripping one leading BOM. Invalid bytes are left unchanged."""
    text = F.col("file_bytes").cast("string")
    without_bom = F.substr(
        "file_bytes", F.lit(len(_BYTE_ORDER_MARK.encode()) + 1)
    ).cast("string")
    return F.when(text.startswith(_BYTE_ORDER_MARK), without_bom).otherwise(text)
