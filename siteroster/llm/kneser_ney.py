"""An interpolated modified Kneser-Ney language model over UTF-8 bytes (Chen and Goodman, 1998).

A byte-level model needs no tokenization and has no out-of-vocabulary symbols, so one model covers
all languages. The counts stay sharded across the cluster, and documents are scored by joining their
n-grams against them.

Each n-gram is encoded as an integer: a leading 1 bit followed by its bytes. N-grams of all orders
can therefore share a table without collisions, and dropping the low eight bits gives the context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.llm.arrays import pack_arrays, unpack_array
from siteroster.llm.blocks import Blocks, group_evenly, text_digests, texts
from siteroster.llm.columns import row_schema_with

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 256
MAX_ORDER = 7
BLOCK_BYTES = 32 << 20
# Caps the n-gram lookups served by one shard at the total requested by this many blocks.
BLOCKS_PER_SHARD = 4

_STAT_COLUMNS = ("kept", "total", "freed")
_NGRAM_BATCH_SIZE = 1_000_000
_PRIME = 1_000_000_007


@dataclass(frozen=True)
class KneserNey:
    """A model stored as a table that can be saved and reloaded, with its required ``shards`` count.

    ``counts`` has one row per ``gram``, where ``kept`` is its discounted count. For the gram as a
    context, ``total`` is the sum of the counts of the n-grams that extend it, and ``freed`` is the
    part of that sum discounted and passed to the next lower order.
    """

    order: int
    counts: DataFrame
    shards: int

    @classmethod
    def train(cls, reference_docs: DataFrame, order: int = 5) -> Self:
        """Train the model on deduplicated texts. Empty input produces a uniform model."""
        return cls.train_on_blocks(Blocks.of(reference_docs, BLOCK_BYTES), order)

    @classmethod
    def train_on_blocks(
        cls,
        blocks: Blocks,
        order: int,
        ids: DataFrame | None = None,
        condition: Column | bool = True,
    ) -> Self:
        """Train the model on documents in blocks, filtered as in ``Blocks.apply_to_distinct``."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
        count_grams = partial(_count_ngrams, order=order)
        raw_counts = blocks.apply_to_distinct(
            count_grams, "gram long, count long", ids, condition
        )
        adjusted = _adjusted_counts(raw_counts, order)
        count, zero = F.col("count"), F.lit(0)
        discount = F.get("discounts", F.least(count, F.lit(3)).cast("int") - 1)
        gram_stats = (F.col("gram"), count - discount, zero, zero)
        context_stats = (F.shiftright("gram", 8), zero, count, discount)
        stat_structs = (
            F.struct(
                *(
                    value.alias(name)
                    for value, name in zip(stats, ("gram", *_STAT_COLUMNS))
                )
            )
            for stats in (gram_stats, context_stats)
        )
        # The discounts table has only one row per order, so it is safe to broadcast.
        counts = (
            adjusted.join(F.broadcast(_estimate_discounts(adjusted)), "order")
            .select(F.inline(F.array(*stat_structs)))
            .groupBy("gram")
            .agg(*(F.sum(name).cast("float").alias(name) for name in _STAT_COLUMNS))
        )
        return cls(order, counts, blocks.count)

    def sized_for(self, trained_bytes: int) -> Self:
        """Return a copy with the shard count sized for ``trained_bytes`` of training text."""
        parallelism = self.counts.sparkSession.sparkContext.defaultParallelism
        return replace(
            self, shards=max(parallelism, math.ceil(trained_bytes / BLOCK_BYTES))
        )

    def perplexities(self, blocks: Blocks) -> DataFrame:
        """Return ``row, digest, n_bytes, perplexity`` per document; ``digest`` is its text hash.

        The end-of-text marker is scored as one extra byte.
        Each block looks up each distinct n-gram once, regardless of its frequency. When the corpus
        is much larger than the model, shards are replicated and each block queries only one replica
        of each, so the number of requests grows only linearly with the corpus.
        """
        replicas = math.ceil(blocks.count / (self.shards * BLOCKS_PER_SHARD))
        total_shards = self.shards * replicas
        build_requests = partial(
            _build_shard_requests, order=self.order, shards=self.shards
        )
        requests = blocks.apply(
            build_requests, "shard int, block int, grams binary"
        ).withColumn("shard", F.col("shard") * replicas + F.col("block") % replicas)
        base_shard = _shard_id(F.col("gram"), self.shards).cast("int") * replicas
        counts = self.counts.withColumn(
            "shard", F.explode(F.sequence(base_shard, base_shard + (replicas - 1)))
        )
        stats_schema = ", ".join(f"{name} binary" for name in _STAT_COLUMNS)
        responses = (
            group_evenly(requests, "shard", total_shards)
            .cogroup(group_evenly(counts, "shard", total_shards))
            .applyInArrow(_join_shard, f"block int, grams binary, {stats_schema}")
        )
        schema = row_schema_with(
            blocks.frame, "digest binary, n_bytes long, perplexity double"
        )
        return blocks.apply_with(
            responses, partial(_score_block, order=self.order), schema
        )


def _shard_id(gram: Column | np.ndarray, shards: int) -> Column | np.ndarray:
    return gram % _PRIME % shards


def _suffix(gram: Column, order: Column) -> Column:
    leading_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * order)
    return gram.bitwiseAND(leading_bit - 1) + leading_bit


def _suffixes(gram: Column, order: int) -> Column:
    orders = (F.lit(k) for k in range(1, order + 1))
    return F.array(
        *(F.struct(k.alias("order"), _suffix(gram, k).alias("gram")) for k in orders)
    )


def _adjusted_counts(raw_counts: DataFrame, highest_order: int) -> DataFrame:
    """Return ``order, gram, count``: raw counts at the highest order, continuation counts below it.

    An n-gram's continuation count is the number of distinct bytes that precede it.
    """
    order, gram = F.col("order"), F.col("gram")
    suffix_counts = (
        raw_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .select(F.inline(_suffixes(gram, highest_order)), "count")
        .groupBy("order", "gram")
        .agg(F.sum("count").alias("count"))
    )
    occurrences = F.struct(
        order, gram, F.when(order == highest_order, F.col("count")).alias("count")
    )
    continuation = F.struct(
        (order - 1).alias("order"),
        _suffix(gram, order - 1).alias("gram"),
        F.when(order > 1, F.lit(1).cast("long")).alias("count"),
    )
    partial_counts = suffix_counts.select(
        F.inline(F.array(occurrences, continuation))
    ).dropna(subset="count")
    return partial_counts.groupBy("order", "gram").agg(F.sum("count").alias("count"))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate each order's ``discounts`` for counts of 1, 2 and 3 or more.

    Falls back to half the count when the data is too sparse. Discounts are cast to decimal so that
    their sums do not depend on row order.
    """
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * base_discount * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts = F.array(*map(estimate_discount, (1, 2, 3))).cast(
        "array<decimal(13, 12)>"
    )
    return counts.groupBy("order").agg(discounts.alias("discounts"))


def _suffix_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    leading_bit = 1 << 8 * order
    return (grams & (leading_bit - 1)) | leading_bit


def _iter_ngram_batches(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, list[int], list[int]]]:
    """Yield bounded batches of the n-grams ending at each byte and at each end-of-text marker.

    Each batch comes with the indices of the rows it covers and their start offsets in the batch.
    """
    chunks, rows, starts = [], [], [0]
    for row, text in enumerate(texts(block)):
        byte_windows = np.ndarray(
            len(text) + 1, ">i8", START * 7 + text + END, strides=(1,)
        )
        for offset in range(0, len(byte_windows), _NGRAM_BATCH_SIZE):
            chunks.append(
                _suffix_ngrams(byte_windows[offset : offset + _NGRAM_BATCH_SIZE], order)
            )
            rows.append(row)
            starts.append(starts[-1] + len(chunks[-1]))
            if starts[-1] >= _NGRAM_BATCH_SIZE:
                yield np.concatenate(chunks), rows, starts[:-1]
                chunks, rows, starts = [], [], [0]
    if chunks:
        yield np.concatenate(chunks), rows, starts[:-1]


def _count_ngrams(block: pa.Table, order: int) -> pa.Table:
    batch_counts = pa.chunked_array(
        [pc.value_counts(grams) for grams, *_ in _iter_ngram_batches(block, order)],
        pa.struct({"values": pa.int64(), "counts": pa.int64()}),
    )
    counts = pa.table(batch_counts.flatten(), ["gram", "count"])
    totals = counts.group_by("gram", use_threads=False).aggregate([("count", "sum")])
    return totals.rename_columns({"count_sum": "count"})


def _build_shard_requests(block: pa.Table, order: int, shards: int) -> pa.Table:
    """Group a block's distinct n-grams and contexts, of all orders, into one request per shard."""
    unique_per_batch = [
        pc.unique(grams) for grams, *_ in _iter_ngram_batches(block, order)
    ]
    suffixes = pc.unique(pa.chunked_array(unique_per_batch)).to_numpy()
    lookup_keys = []
    for k in range(order, 0, -1):
        suffixes = pd.unique(_suffix_ngrams(suffixes, k))
        lookup_keys += [suffixes, suffixes >> 8]
    grams = pd.unique(np.concatenate(lookup_keys))
    grams = grams[np.lexsort((grams, _shard_id(grams, shards)))]
    requests = pack_arrays("shard", _shard_id(grams, shards), {"grams": grams})
    return requests.append_column(
        "block", pa.repeat(block["block"][0], requests.num_rows)
    )


def _join_shard(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the statistics of each block's requested n-grams, using 0 for unseen n-grams."""
    grams = unpack_array(asked["grams"], np.int64)
    sizes = pc.binary_length(asked["grams"]).to_numpy() // grams.itemsize
    indices = pd.Index(counts["gram"].to_numpy()).get_indexer(grams)
    stats = {
        name: np.r_[counts[name].to_numpy(), np.float32(0)][indices]
        for name in _STAT_COLUMNS
    }
    return pack_arrays(
        "block", np.repeat(asked["block"].to_numpy(), sizes), {"grams": grams} | stats
    )


def _interpolate(gram_index: pd.Index, answers: pa.Table, order: int) -> pd.Series:
    """Return the interpolated log probability of each highest-order n-gram in ``answers``."""
    discounted, total, backoff_mass = (
        unpack_array(answers[name], np.float32) for name in _STAT_COLUMNS
    )
    grams = gram_index[gram_index >= 1 << 8 * order].to_numpy()
    probability = np.full(len(grams), 1 / ALPHABET_SIZE)
    for k in range(1, order + 1):
        suffix = _suffix_ngrams(grams, k)
        gram_pos = gram_index.get_indexer(suffix)
        context_pos = gram_index.get_indexer(suffix >> 8)
        mass = discounted[gram_pos] + backoff_mass[context_pos] * probability
        np.divide(
            mass, total[context_pos], out=probability, where=total[context_pos] > 0
        )
    return pd.Series(np.log(probability), grams)


def _score_block(block: pa.Table, answers: pa.Table, order: int) -> pa.Table:
    log_probs = _interpolate(
        pd.Index(unpack_array(answers["grams"], np.int64)), answers, order
    )
    lengths = np.zeros(block.num_rows, np.int64)
    log_prob_sums = np.zeros(block.num_rows)
    for grams, rows, starts in _iter_ngram_batches(block, order):
        lengths[rows] += np.diff(starts, append=len(grams))
        log_prob_sums[rows] += np.add.reduceat(
            log_probs.to_numpy()[log_probs.index.get_indexer(grams)], starts
        )
    scores = {"n_bytes": lengths - 1, "perplexity": np.exp(-log_prob_sums / lengths)}
    return pa.table({"row": block["row"], "digest": text_digests(block)} | scores)
