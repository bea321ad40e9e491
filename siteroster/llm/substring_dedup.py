"""Exact substring deduplication across documents using suffix arrays.

A window is any ``min_length`` consecutive bytes of one text. Texts are split into segments (runs of
consecutive windows, also called ``pieces``), which are partitioned into buckets (the ``home``
column) so that identical windows always land in the same small suffix array (see ``anchors``).
Identical windows are adjacent in that array, and all except those with the smallest document ID are
marked as duplicates.

Identical segments are deduplicated before each shuffle and each sort. To handle skew, segments of
very frequent passages are first partitioned by content and deduplicated, and only the distinct ones
are sent to their anchor's suffix array. An anchor that still has too many segments is split by
repartitioning its windows on a longer anchor, up to the full window. As a result, no suffix array
grows with the number of copies of a passage or the number of contexts it appears in.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.llm import anchors
from siteroster.llm.anchors import Anchors, BlockText
from siteroster.llm.arrays import enumerate_counts, run_start_indices
from siteroster.llm.blocks import Blocks, group_evenly
from siteroster.llm.columns import row_schema_with, unpack_row
from siteroster.llm.suffix_array import suffix_array
from siteroster.scaling.joins import skew_join

BLOCK_BYTES = 8 << 20
CORPUS_BYTES_PER_BIN = 1 << 20
# Small buckets share a suffix array up to this size, so that sorting still fits in the CPU cache.
SUFFIX_ARRAY_BYTES = 12 << 10

# A segment covers the windows that start in ``[start, stop)`` within a block. Null content marks a
# confirmed duplicate; segments that still have content are pending.
_SEGMENT_SCHEMA = (
    "block int, start long, stop long, rank long, home long, content binary"
)
_SEGMENT_COLUMN_TYPES = {"block": pa.int32(), "content": pa.binary()}
_SEGMENTS_PER_BATCH = 10_000
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    max_uses: int = 128,
    max_pieces: int = 2048,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller ID.

    Returns ``doc_id, n_bytes, removed, kept`` for every row.

    A byte is removed if it is part of a ``min_length``-byte window that also occurs in a document
    with a smaller ID. Matches never span documents and are evaluated against the original input.
    ``removed`` lists the ``start`` and ``stop`` of each maximal removed span. ``kept`` holds the
    remaining bytes, as binary because a span boundary may split a multi-byte character.

    ``max_uses`` and ``max_pieces`` control skew handling and do not affect the result. A passage
    with more than ``max_uses`` occurrences is spread across tasks, and an anchor with more than
    ``max_pieces`` distinct segments is spread across suffix arrays.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Rows with
    the same ID are not deduplicated against each other, and null IDs sort last. Empty input
    produces empty output.
    """
    if min_length < 2 or not 0 <= max_uses <= anchors.MAX_OCCURRENCES:
        raise ValueError(
            f"min_length must be 2 or more, and max_uses at most {anchors.MAX_OCCURRENCES}"
        )
    blocks = Blocks.of(documents, BLOCK_BYTES, carry)
    router = Anchors(min_length, blocks.count, max_uses)
    occurrences = blocks.apply(router.sightings, anchors.OCCURRENCES_SCHEMA)
    assignments = group_evenly(occurrences, "bucket", blocks.count).applyInArrow(
        lambda bucket: router.homes(bucket), anchors.HOME_SECTIONS_SCHEMA
    )
    segments = blocks.apply_with(
        assignments, partial(_split_into_segments, router=router), _SEGMENT_SCHEMA
    )

    n_bins = max(blocks.count, math.ceil(blocks.total_bytes / CORPUS_BYTES_PER_BIN))
    bucketed = _assign_frequent_buckets(
        _shuffle_and_match_segments(segments, n_bins, min_length), router, max_pieces
    )
    duplicates = _shuffle_and_match_segments(bucketed, n_bins, min_length).select(
        "block", "start", "stop"
    )

    result_schema = (
        "n_bytes long, removed array<struct<start long, stop long>>, kept binary"
    )
    remove_spans = partial(_remove_duplicate_spans, length=min_length)
    deduplicated = blocks.apply_with(
        duplicates, remove_spans, row_schema_with(blocks.frame, result_schema)
    )
    return unpack_row(deduplicated, "n_bytes", "removed", "kept")


def _shuffle_and_match_segments(
    pieces: DataFrame, n_bins: int, length: int
) -> DataFrame:
    """Shuffle segments by bucket or content, then find duplicate segments and windows."""

    def match_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _build_segment_table([], [], [])
        n_deduplicated = 0
        for batch in batches:
            incoming = pa.table(batch).select(buffer.column_names)
            is_pending = incoming["content"].is_valid().to_numpy()
            yield from incoming.filter(~is_pending).to_batches()
            buffer = pa.concat_tables([buffer, incoming.filter(is_pending)])
            if buffer.num_rows > 2 * n_deduplicated + _SEGMENTS_PER_BATCH:
                buffer, duplicates = _deduplicate_segments(buffer)
                n_deduplicated = buffer.num_rows
                yield from duplicates.to_batches()
        originals, duplicates = _deduplicate_segments(buffer)
        for result in chain(
            [duplicates], _find_duplicates_by_bucket(originals, length)
        ):
            yield from result.to_batches()

    shuffle_key = (
        F.when(F.isnull("content"), F.xxhash64("block", "start"))
        .when(F.col("home") == anchors.FREQUENT, F.xxhash64("content"))
        .otherwise(F.xxhash64("home"))
    )
    binned = pieces.withColumn("bin", F.pmod(shuffle_key, F.lit(n_bins)).cast("int"))
    return group_evenly(binned, "bin", n_bins).applyInArrow(
        match_segments, _SEGMENT_SCHEMA
    )


def _assign_frequent_buckets(
    pieces: DataFrame, router: Anchors, max_pieces: int
) -> DataFrame:
    """Bucket each window of the pending segments by its shortest anchor that is not a hot key.

    Segments are hash-partitioned evenly into shards (the ``lot`` column). Each shard counts its
    anchors at every width and receives those that are hot across the whole corpus, so identical
    windows get the same bucket in every shard.
    """
    gap = router.length - router.width
    widths = sorted(
        {router.length - gap // divisor for divisor in (1, 2, 4)} - {router.length}
    )

    def get_pending_text(shard: pa.Table) -> BlockText:
        return BlockText.of_pieces(shard.filter(shard["content"].is_valid()))

    def count_anchors(shard: pa.Table) -> pa.Table:
        text = get_pending_text(shard)
        all_anchors = np.concatenate([router.runs(text, width)[2] for width in widths])
        unique_anchors, counts = np.unique(all_anchors, return_counts=True)
        shard_ids = pa.repeat(shard["lot"][0], len(counts))
        return pa.table({"lot": shard_ids, "anchor": unique_anchors, "uses": counts})

    def assign_buckets(shard: pa.Table, shard_hot_anchors: pa.Table) -> pa.Table:
        duplicates = shard.filter(shard["content"].is_null()).drop_columns("lot")
        bucketed = _split_by_bucket(
            get_pending_text(shard),
            shard_hot_anchors["anchor"].to_numpy(),
            router,
            widths,
        )
        return pa.concat_tables([duplicates, bucketed])

    shard_id = F.pmod(F.xxhash64("block", "start"), F.lit(router.buckets)).cast("int")
    shards = group_evenly(pieces.withColumn("lot", shard_id), "lot", router.buckets)
    anchor_counts = shards.applyInArrow(
        count_anchors, "lot int, anchor long, uses long"
    )
    totals = anchor_counts.groupBy("anchor").agg(F.sum("uses").alias("total"))
    hot_anchors = skew_join(
        anchor_counts, totals.filter(F.col("total") > max_pieces), ["anchor"], "semi"
    )
    return shards.cogroup(
        group_evenly(hot_anchors, "lot", router.buckets)
    ).applyInArrow(assign_buckets, _SEGMENT_SCHEMA)


def _split_by_bucket(
    text: BlockText, hot_anchors: np.ndarray, router: Anchors, widths: list[int]
) -> pa.Table:
    """Split segments into runs of windows that share a bucket, widening anchors that are hot."""
    bucketed = []
    for width in (*widths, router.length):
        start, stop, anchor = router.runs(text, width)
        is_assigned = ~np.isin(anchor, hot_anchors) | (width == router.length)
        bucketed.append(
            _build_subsegments(
                text,
                start[is_assigned],
                stop[is_assigned],
                anchor[is_assigned],
                router.length,
            )
        )
        _, start, stop = _merge_adjacent_runs(
            start[~is_assigned], stop[~is_assigned], is_assigned[~is_assigned]
        )
        text = BlockText.of_pieces(
            _build_subsegments(text, start, stop, pa.nulls(len(start)), router.length)
        )
    return pa.concat_tables(_deduplicate_segments(pa.concat_tables(bucketed)))


def _build_subsegments(
    text: BlockText, start: np.ndarray, stop: np.ndarray, home: Sequence, length: int
) -> pa.Table:
    """Build new segments from the given runs of windows in a text of concatenated segments."""
    segment_idx = text.document_at(start)
    block_offset = (
        text.rows["start"].to_numpy()[segment_idx] + start - text.borders[segment_idx]
    )
    content = [
        text.data[a : b + length - 1] for a, b in zip(start.tolist(), stop.tolist())
    ]
    block = text.rows["block"].take(segment_idx)
    rank = text.ranks[segment_idx]
    return _build_segment_table(
        block,
        block_offset,
        block_offset + stop - start,
        rank=rank,
        home=home,
        content=content,
    )


def _find_duplicates_by_bucket(pieces: pa.Table, length: int) -> Iterator[pa.Table]:
    """Find duplicate windows in each bucket, passing through segments that have no bucket yet."""
    is_frequent = pieces["home"].to_numpy() == anchors.FREQUENT
    yield pieces.filter(is_frequent)
    bucketed = pieces.filter(~is_frequent).sort_by("home")
    sizes = pc.binary_length(bucketed["content"]).to_numpy()
    bucket_starts = run_start_indices(bucketed["home"].to_numpy())
    batch_starts = bucket_starts[
        run_start_indices(
            (np.cumsum(sizes) - sizes)[bucket_starts] // SUFFIX_ARRAY_BYTES
        )
    ]
    for begin, end in pairwise([*batch_starts, bucketed.num_rows]):
        yield _find_duplicate_runs(bucketed[begin:end], length)


def _build_segment_table(
    block: Sequence[int],
    start: Sequence[int],
    stop: Sequence[int],
    **extra_columns: Sequence,
) -> pa.Table:
    null_columns = dict.fromkeys(("rank", "home", "content"), pa.nulls(len(start)))
    columns = (
        {"block": block, "start": start, "stop": stop} | null_columns | extra_columns
    )
    return pa.table(
        columns,
        pa.schema({name: _SEGMENT_COLUMN_TYPES.get(name, "int64") for name in columns}),
    )


def _merge_adjacent_runs(
    start: np.ndarray, stop: np.ndarray, key: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge contiguous runs that share a key.

    Returns each merged run's first input index, start and stop.
    """
    is_boundary = (start[1:] != stop[:-1]) | (key[1:] != key[:-1])
    first_idx = np.flatnonzero(np.r_[True, is_boundary][: len(start)])
    return first_idx, start[first_idx], np.maximum.reduceat(stop, first_idx)


def _split_into_segments(block: pa.Table, homes: pa.Table, router: Anchors) -> pa.Table:
    text = BlockText.of(block)
    start, stop, anchor = router.runs(text)
    bucket = anchors.lookup_home_sections(anchor, homes)
    start, stop, bucket = (
        values[bucket != anchors.UNSHARED] for values in (start, stop, bucket)
    )
    # Leave frequent runs unmerged so that a passage yields the same segments wherever it occurs.
    first_idx, start, stop = _merge_adjacent_runs(
        start, stop, np.where(bucket == anchors.FREQUENT, ~start, bucket)
    )
    ends = stop + router.length - 1
    segments = _build_segment_table(
        pa.repeat(block["block"][0], len(start)),
        start,
        stop,
        rank=text.ranks[text.document_at(start)],
        home=bucket[first_idx],
        content=[
            text.data[begin:end] for begin, end in zip(start.tolist(), ends.tolist())
        ],
    )
    originals, duplicates = _deduplicate_segments(segments)
    block_ids, start, stop = (
        duplicates[name].to_numpy() for name in ("block", "start", "stop")
    )
    first_idx, start, stop = _merge_adjacent_runs(start, stop, block_ids)
    return pa.concat_tables(
        [originals, _build_segment_table(block_ids[first_idx], start, stop)]
    )


def _get_distinct_contents(pieces: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct contents, the minimum rank of each, and each segment's content index."""
    encoded = pieces["content"].combine_chunks().dictionary_encode()
    content_idx = encoded.indices.to_numpy()
    min_rank = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_rank, content_idx, pieces["rank"].to_numpy())
    return encoded.dictionary, min_rank, content_idx


def _deduplicate_segments(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split segments into originals and exact duplicates of a segment with a smaller document ID.

    The resulting rows do not depend on input order, so task retries are deterministic.
    """
    _, min_rank, content_idx = _get_distinct_contents(pieces)
    is_duplicate = pieces["rank"].to_numpy() > min_rank[content_idx]
    duplicate_spans = pieces.select(["block", "start", "stop"]).filter(is_duplicate)
    return pieces.filter(~is_duplicate), _build_segment_table(*duplicate_spans.columns)


def _find_duplicate_runs(pieces: pa.Table, length: int) -> pa.Table:
    """Use a suffix array to find runs of windows that also occur under a smaller document ID."""
    contents, min_rank, content_idx = _get_distinct_contents(pieces)
    text = b"".join(contents.to_pylist())
    sizes = pc.binary_length(contents).to_numpy()
    content_at, offset = enumerate_counts(sizes)
    suffixes = np.array(suffix_array(text))
    suffixes = suffixes[(offset <= sizes[content_at] - length)[suffixes]]

    windows = np.ndarray(len(text) - length + 1, f"V{length}", text, strides=(1,))
    group_starts = run_start_indices(windows[suffixes])
    rank = min_rank[content_at[suffixes]]
    group_min_rank = np.repeat(
        np.minimum.reduceat(rank, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    duplicate_pos = np.sort(suffixes[rank > group_min_rank])
    _, start, stop = _merge_adjacent_runs(
        duplicate_pos, duplicate_pos + 1, content_at[duplicate_pos]
    )

    run_offsets = np.searchsorted(content_at[start], np.arange(len(contents) + 1))
    segment_idx, local_run_idx = enumerate_counts(np.diff(run_offsets)[content_idx])
    run_idx = run_offsets[content_idx[segment_idx]] + local_run_idx
    block_offset = pieces["start"].to_numpy()[segment_idx] + offset[start[run_idx]]
    return _build_segment_table(
        pieces["block"].take(segment_idx),
        block_offset,
        block_offset + (stop - start)[run_idx],
    )


def _remove_duplicate_spans(
    block: pa.Table, repeats: pa.Table, length: int
) -> pa.Table:
    text = BlockText.of(block)
    # Runs never share a window, so starts and stops can be sorted independently.
    start = np.sort(repeats["start"])
    stop = np.sort(repeats["stop"]) + length - 1
    doc_idx = text.document_at(start)
    clipped_stop = np.minimum(stop, np.r_[start[1:], stop[-1:]])
    first_idx, start, stop = _merge_adjacent_runs(start, clipped_stop, doc_idx)
    spans_by_doc = [[] for _ in range(text.rows.num_rows)]
    for row_idx, begin, end in zip(
        doc_idx[first_idx].tolist(), start.tolist(), stop.tolist()
    ):
        spans_by_doc[row_idx].append((begin, end))

    removed, kept = [], []
    for doc_spans, (begin, end) in zip(spans_by_doc, pairwise(text.borders.tolist())):
        boundaries = [begin, *(pos for span in doc_spans for pos in span), end]
        kept.append(
            b"".join(text.data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
        )
        removed.append([(a - begin, b - begin) for a, b in doc_spans])
    return pa.table(
        {
            "row": text.rows["row"],
            "n_bytes": np.diff(text.borders),
            "removed": pa.array(removed, _SPANS_TYPE),
            "kept": pa.array(kept, pa.binary()),
        }
    )
