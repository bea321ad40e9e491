"""Exact deduplication by inserting full texts into Patricia tries.

Each scan task first combines duplicates map-side, so even a text that makes up a third of the
corpus is shuffled only about once per task. Texts are then partitioned by length and hash, and a
second trie compares them byte by byte. Subtrees that do not fit in memory are spilled to the shared
directory and repartitioned for another pass.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.llm.columns import pack_row, text_bytes, unpack_row
from siteroster.llm.patricia import ENTRY_BYTES, Representative, PatriciaTrie
from siteroster.scaling.joins import skew_join
from siteroster.workspace import stage

TRIE_BYTES = 64 << 20

_BATCH_BYTES = 4 << 20


def exact_duplicates(
    documents: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row.

    Exactly one row is kept per distinct text: the one with the "smallest" or "largest" id, depending
    on ``keep``. Null and empty texts are equal. Duplicate rows each count towards ``group_size``,
    and a null id is kept only if its group has no non-null id. Empty input gives empty output.
    """
    hashed_df = stage(
        documents.select(
            "doc_id",
            F.sha2(text_bytes(), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    # Row numbers break ties between rows sharing the kept id. The struct makes the join null-safe.
    id_key = F.struct("doc_id").alias("named")
    first_rows_df = hashed_df.groupBy("text_sha256", id_key).agg(
        F.min("row_no").alias("keep_row")
    )
    representatives_df = (
        distinct_texts(documents, keep, trie_bytes=trie_bytes)
        .select("text_sha256", id_key, F.col("doc_id").alias("keep_id"), "group_size")
        .join(first_rows_df, ["text_sha256", "named"])
    )
    return skew_join(hashed_df, representatives_df, ["text_sha256"]).selectExpr(
        "doc_id", "keep_id", "group_size", "row_no = keep_row as kept", "text_sha256"
    )


def distinct_texts(
    documents: DataFrame,
    keep: str = "smallest",
    carry: Sequence[str] = (),
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id, group_size, text_sha256`` for only the rows that ``exact_duplicates`` keeps.

    Including ``text`` in ``carry`` adds no shuffle data, since it is recovered from the trie key.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest"')
    with_text = "text" in carry
    # The key already holds the text, so the row struct only records whether it is null.
    row = pack_row(carry)
    if with_text:
        row = row.withField("text", F.when(F.isnotnull("text"), ""))
    doc_id = F.col("doc_id").cast("long")
    sort_key = F.array(
        doc_id.isNull().cast("long"),
        F.zeroifnull(doc_id if keep == "smallest" else F.bitwise_not(doc_id)),
        F.xxhash64(F.to_json(row)),
    )
    entries_df = documents.select(
        text_bytes().alias("key"),
        sort_key.alias("identifier"),
        row.alias("row"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(None).cast("string").alias("text_sha256"),
    )
    representatives_df = reduce(
        DataFrame.union, _run_dedup_passes(entries_df, trie_bytes, with_text)
    )
    if with_text:
        text = F.concat("row.text", F.col("key").cast("string"))
        representatives_df = representatives_df.withColumn(
            "row", F.col("row").withField("text", text)
        )
    return unpack_row(representatives_df, "group_size", "text_sha256")


def _run_dedup_passes(
    entries_df: DataFrame, trie_bytes: int, with_text: bool
) -> Iterator[DataFrame]:
    """Yield the representatives finalized by each pass: rows with a non-null ``text_sha256``."""
    merge = partial(_merge_batches, max_bytes=trie_bytes, with_text=with_text)
    schema = entries_df.schema.toNullable()
    pending_df = entries_df.mapInArrow(partial(merge, final=False), schema)
    num_partitions = int(
        entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    seed = 0
    while True:
        partitioned_df = pending_df.repartition(
            num_partitions, F.length("key"), F.xxhash64(F.lit(seed), "key")
        )
        merged_df = stage(partitioned_df.mapInArrow(partial(merge, final=True), schema))
        yield merged_df.filter(F.isnotnull("text_sha256"))
        pending_df = merged_df.filter(F.isnull("text_sha256"))
        pending_count, pending_bytes = pending_df.agg(
            F.count("*"), F.sum(F.length("key") + ENTRY_BYTES)
        ).first()
        if not pending_count:
            return
        num_partitions = min(pending_count, math.ceil(2 * pending_bytes / trie_bytes))
        seed = seed + 1


def _merge_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int, with_text: bool, final: bool
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie(max_bytes, final)
    schema = None
    for batch in batches:
        schema = batch.schema
        columns = (
            batch[name].to_pylist() for name in ("identifier", "row", "group_size")
        )
        spills = map(
            trie.insert,
            (key.as_py() for key in batch["key"]),
            map(Representative, *columns),
        )
        yield from _to_record_batches(
            ((*entry, None) for spill in spills for entry in spill), schema
        )
    if final:
        remaining_entries = (
            (key if with_text else b"", representative, hashlib.sha256(key).hexdigest())
            for key, representative in trie.entries()
        )
    else:
        remaining_entries = ((*entry, None) for entry in trie.entries())
    yield from _to_record_batches(remaining_entries, schema)


def _to_record_batches(
    entries: Iterable[tuple[bytes, Representative, str | None]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for key, representative, digest in entries:
        buffer.append(
            (
                key,
                representative.identifier,
                representative.row,
                representative.copies,
                digest,
            )
        )
        buffer_bytes += len(key) + ENTRY_BYTES
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
