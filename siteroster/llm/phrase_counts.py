"""Compute exact counts of frequent phrases (n-grams) per language.

Most phrases occur once, so counting shuffles about one record per word of the corpus. Each task
pre-aggregates a chunk of text, hash-partitions the distinct phrases into shards and sends each
shard one compressed block of counts. A phrase appears only once in a chunk's blocks regardless of
its frequency, which avoids shard skew.

A chunk is sent to at most ``fan_out`` addresses, which keeps blocks large at any corpus size. With
more shards than that, blocks pass through several shuffle rounds and are re-aggregated in each.
"""

import math
import re
import string
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from siteroster.llm.arrays import slice_by_size, run_start_indices
from siteroster.llm.columns import text_bytes

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 4 << 20
FAN_OUT = 4096

# Punctuation and line breaks end a text segment; phrases never span segments.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEGMENT_SEPARATOR = b"\n"
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode()
    + b" "
    + _SEGMENT_SEPARATOR * len(_SEGMENT_DELIMITERS),
)
_WORD_BOUNDARY = re.compile(rb"[ \n]|\Z")
_PACKED_COUNTS_SCHEMA = (
    "lang string, address int, phrases binary, counts binary, shards binary"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``lang, phrase, count`` for phrases that occur at least ``min_count`` times.

    Phrases have at most ``max_words`` words. ASCII letters are lower-cased, spaces and tabs
    separate words, and overlapping occurrences all count. The empty phrase holds the language's
    total word count. There is one shard per ``shard_bytes`` of text; neither that setting nor
    ``fan_out`` affects the result.
    """
    if fan_out < 2:
        raise ValueError("a load must be dealt to at least two addresses")
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    shards = max(parallelism, math.ceil(total_bytes / shard_bytes))
    num_partitions = min(
        shards, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Number of adjacent shards sharing an address range after each shuffle round, last round first.
    spans = [1]
    while spans[-1] * fan_out < shards:
        spans.append(spans[-1] * fan_out)

    def shuffle_by_address(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "address").groupBy("address", "lang")

    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    count_partition = partial(
        _count_batches,
        max_words=max_words,
        shards=shards,
        span=spans[-1],
        load_bytes=shard_bytes,
    )
    packed_df = documents.select(language, text_bytes().alias("data")).mapInArrow(
        count_partition, _PACKED_COUNTS_SCHEMA
    )
    for span in reversed(spans[:-1]):
        packed_df = shuffle_by_address(packed_df).applyInArrow(
            _make_combiner(span), _PACKED_COUNTS_SCHEMA
        )
    return shuffle_by_address(packed_df).applyInArrow(
        lambda packed_counts: _filter_frequent(packed_counts, min_count),
        "lang string, phrase string, count long",
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch],
    max_words: int,
    shards: int,
    span: int,
    load_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["data"].filter(pc.equal(batch["lang"], language))
            context = pa.array([], pa.large_binary())
            for chunk in _iter_text_chunks(texts, load_bytes):
                words = pa.concat_arrays([context, _words(chunk)])
                counts = _count_ngrams(words, len(context), max_words, shards)
                yield _pack_counts(
                    language.as_py(), counts, span, sender=xxhash.xxh32_intdigest(chunk)
                )
                context = words[max(0, len(words) - max_words + 1) :]


def _iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[bytes]:
    """Yield the normalised, separator-terminated texts in chunks that end on word boundaries."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes):
        data = _SEGMENT_SEPARATOR.join([*texts[row_slice].to_pylist(), b""]).translate(
            _NORMALISATION_TABLE
        )
        start = 0
        while start < len(data):
            stop = _WORD_BOUNDARY.search(data, start + 2 * chunk_bytes).end()
            yield data[start:stop]
            start = stop


def _words(chunk: bytes) -> pa.Array:
    """Split a chunk into words, keeping each segment separator as its own token."""
    padded = pa.array(
        [chunk.replace(_SEGMENT_SEPARATOR, b" " + _SEGMENT_SEPARATOR + b" ")],
        pa.large_binary(),
    )
    words = pc.split_pattern(padded, b" ").flatten()
    return words.filter(pc.binary_length(words).to_numpy() > 0)


def _count_ngrams(
    words: pa.Array, context_length: int, max_words: int, shards: int
) -> pa.Table:
    """Return ``phrase, count, shard``, counting n-grams ending after the first ``context_length`` words.

    Each phrase gets an id derived from its prefix's id and its last word's id, so its text and hash
    are built only once per distinct phrase.
    """
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    is_word = np.r_[
        pc.not_equal(words, _SEGMENT_SEPARATOR).to_numpy(zero_copy_only=False), False
    ]

    end_indices = np.flatnonzero(is_word)
    phrase_ids = np.zeros(len(end_indices), np.int64)
    phrases = pa.array([b""], words.type)
    hashes = np.zeros(1, np.uint64)
    tables = [
        _build_counts_table(
            phrases, [np.count_nonzero(end_indices >= context_length)], [0]
        )
    ]
    for prefix_length in range(max_words):
        codes, phrase_ids = np.unique(
            phrase_ids * len(vocabulary) + word_ids[end_indices], return_inverse=True
        )
        prefix_ids, last_word_ids = np.divmod(codes, max(len(vocabulary), 1))
        separator = pa.scalar(b" " if prefix_length else b"", words.type)
        phrases = pc.binary_join_element_wise(
            phrases.take(prefix_ids), vocabulary.take(last_word_ids), separator
        )
        hashes = (hashes[prefix_ids] + word_hashes[last_word_ids]) * _HASH_MULTIPLIER
        counts = np.bincount(
            phrase_ids[end_indices >= context_length], minlength=len(codes)
        )
        tables.append(_build_counts_table(phrases, counts, (hashes >> 32) % shards))
        has_next_word = is_word[end_indices + 1]
        end_indices = end_indices[has_next_word] + 1
        phrase_ids = phrase_ids[has_next_word]
    return pa.concat_tables(tables)


def _build_counts_table(
    phrases: pa.Array, counts: ArrayLike, shards: ArrayLike
) -> pa.Table:
    numeric_columns = {
        "count": np.asarray(counts, np.int64),
        "shard": np.asarray(shards, np.int32),
    }
    return pa.table({"phrase": phrases} | numeric_columns)


def _pack_counts(
    language: str, counts: pa.Table, span: int, sender: int
) -> pa.RecordBatch:
    """Pack counts into one compressed block per range of ``span`` shards.

    ``sender`` acts as a salt that selects one of the addresses in each range.
    """
    range_ids = counts["shard"].to_numpy() // span
    sort_order = pc.sort_indices(range_ids)
    phrases, counts, shards = (
        column.combine_chunks() for column in counts.take(sort_order).columns
    )
    range_ids = range_ids[sort_order]
    range_starts = run_start_indices(range_ids)
    phrase_lists = pa.LargeListArray.from_arrays(
        np.r_[range_starts, len(range_ids)], phrases
    )
    payloads = {
        "phrases": pc.binary_join(
            phrase_lists, pa.scalar(_SEGMENT_SEPARATOR, phrases.type)
        ).to_pylist(),
        "counts": np.split(counts.to_numpy(), range_starts[1:]),
        "shards": np.split(shards.to_numpy(), range_starts[1:]),
    }
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "lang": [language] * len(range_starts),
            "address": range_ids[range_starts] * span + sender % span,
        }
        | {name: [compress(part) for part in parts] for name, parts in payloads.items()}
    )


def _sum_counts(packed_counts: pa.Table) -> pa.Table:
    """Decompress blocks and sum their counts by phrase, returning ``phrase, count, shard``."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decompress_column(name: str, separator: bytes = b"") -> bytes:
        return separator.join(map(decompress, packed_counts[name].to_pylist()))

    joined_phrases = pa.array(
        [decompress_column("phrases", _SEGMENT_SEPARATOR)], pa.large_binary()
    )
    encoded = (
        pc.split_pattern(joined_phrases, _SEGMENT_SEPARATOR)
        .flatten()
        .dictionary_encode()
    )
    phrase_ids = encoded.indices.to_numpy()
    counts, shards = np.zeros((2, len(encoded.dictionary)), np.int64)
    np.add.at(counts, phrase_ids, np.frombuffer(decompress_column("counts"), np.int64))
    shards[phrase_ids] = np.frombuffer(decompress_column("shards"), np.int32)
    return _build_counts_table(encoded.dictionary, counts, shards)


def _make_combiner(span: int) -> Callable[[pa.Table], pa.Table]:
    def combine(packed_counts: pa.Table) -> pa.Table:
        language = packed_counts["lang"][0].as_py()
        address = packed_counts["address"][0].as_py()
        return pa.table(
            _pack_counts(language, _sum_counts(packed_counts), span, sender=address)
        )

    return combine


def _filter_frequent(packed_counts: pa.Table, min_count: int) -> pa.Table:
    counts = _sum_counts(packed_counts)
    frequent = counts.filter(counts["count"].to_numpy() >= min_count)
    return pa.table(
        {
            "lang": pa.repeat(packed_counts["lang"][0], frequent.num_rows),
            "phrase": frequent["phrase"].cast(pa.string(), safe=False),
            "count": frequent["count"],
        }
    )
