"""Hash-partition documents into blocks for operators that make multiple passes over the text.

Each block issues one batch of corpus-wide lookups for all of its documents, and the results are
routed back by block id. Texts are compressed and shuffled once; all passes within one query plan
reuse that shuffle output, which Spark recomputes if an executor is lost.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.types import StructType

from siteroster.llm.columns import pack_row, row_schema_with, text_bytes


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks.

    ``frame`` has the columns ``row``, ``packed`` (compressed text) and ``block`` (0-based block id).
    """

    frame: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_bytes: int, carry: Sequence[str] = ()
    ) -> Self:
        """Hash-partition documents by id into blocks of about ``block_bytes`` of text."""
        total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(parallelism, math.ceil(total_bytes / block_bytes))
        uncompressed_df = documents.select(
            pack_row(carry),
            text_bytes().alias("packed"),
            _block_id(F.coalesce("doc_id", F.xxhash64("text")), num_blocks),
        )
        compressed_df = uncompressed_df.mapInArrow(
            _compress, row_schema_with(uncompressed_df, "packed binary, block int")
        )
        return cls(compressed_df, num_blocks, total_bytes)

    def apply(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func(block)`` to each block."""
        grouped = group_evenly(self.frame, "block", self.count)
        return grouped.applyInArrow(lambda block: func(block), schema)

    def apply_with(
        self,
        lookup_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``lookup_df`` on ``block`` and apply ``func(block, lookup)`` to each block."""
        cogrouped = group_evenly(self.frame, "block", self.count).cogroup(
            group_evenly(lookup_df, "block", self.count)
        )
        return cogrouped.applyInArrow(lambda block, lookup: func(block, lookup), schema)

    def apply_to_distinct(
        self,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
        ids: DataFrame | None = None,
        digest_filter: Column | bool = True,
    ) -> DataFrame:
        """Apply ``func`` to each block after deduplicating texts across all blocks.

        If ``ids`` is given, only documents whose ``doc_id`` appears in it are included.
        ``digest_filter`` further restricts the texts with a predicate on the ``digest`` column.
        """

        def compute_digests(block: pa.Table) -> pa.Table:
            columns = {
                "doc_id": doc_ids(block),
                "digest": text_digests(block),
                "block": block["block"],
            }
            return pa.table(columns)

        def apply_to_assigned(block: pa.Table, assigned: pa.Table) -> pa.Table:
            return func(
                block.take(pc.index_in(assigned["digest"], text_digests(block)))
            )

        digests_df = self.apply(
            compute_digests, "doc_id long, digest binary, block int"
        )
        if ids is not None:
            distinct_ids_df = ids.select(F.col("doc_id").cast("long")).distinct()
            digests_df = digests_df.join(distinct_ids_df, "doc_id", "semi")
        assignments_df = (
            digests_df.filter(F.lit(digest_filter))
            .groupBy("digest")
            .agg(F.min("block").alias("block"))
        )
        return self.apply_with(assignments_df, apply_to_assigned, schema)


def group_evenly(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group by an integer key in ``[0, num_groups)``, spreading groups evenly across partitions."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, key).groupBy(key)


def texts(block: pa.Table) -> Iterator[bytes]:
    """Yield the decompressed UTF-8 text of each row in a block."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(compressed.as_py()) for compressed in block["packed"])


def text_digests(block: pa.Table) -> pa.Array:
    """Return the SHA-256 digest of each text in a block."""
    return pa.array(
        (hashlib.sha256(text).digest() for text in texts(block)), pa.binary()
    )


def doc_ids(block: pa.Table) -> pa.ChunkedArray:
    """Return the ``doc_id`` of each row in a block."""
    return pc.struct_field(block["row"], "doc_id").cast(pa.int64())


def _block_id(doc_id: Column, num_blocks: int) -> Column:
    return (
        F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        compressed = pa.array(
            (compress(text.as_py()) for text in batch["packed"]), pa.binary()
        )
        yield pa.record_batch(
            {"row": batch["row"], "packed": compressed, "block": batch["block"]}
        )
