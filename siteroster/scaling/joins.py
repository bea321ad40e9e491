"""Equi-joins for data with skewed join keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
BLOOM_WORDS = 1 << 22
BLOCK_ROWS = 1000
# Each hot key takes 24 bytes regardless of its length, so this many are cheap to broadcast.
MAX_BROADCAST_KEYS = 100_000


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the join keys, before or after,
    silently disables the optimization. Adding a hash of the keys to the join condition gives the
    join its own partitioning. A side that turns out to be small is still broadcast.
    """
    _require_matching_key_types(left, right, on)
    key_hash = F.xxhash64(*on)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def _require_matching_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in on if left_types[key] != right_types[key]]:
        raise TypeError(
            f"equal values of different types hash differently: {', '.join(mismatched)}"
        )


@dataclass(frozen=True)
class HotKeys:
    """The keys of an inner join that have many rows on both sides.

    AQE detects skew from input size, so it misses a key whose join output is huge. Both sides of
    such a key are salted into blocks, and each pair of blocks is joined independently. The choice
    of hot keys affects only how the work is distributed, never the join result.
    """

    blocks: DataFrame | None
    """Each hot key's hash ``_key`` and block counts ``_left`` and ``_right``, or None if no skew."""

    @classmethod
    def of(
        cls,
        key_counts: DataFrame,
        agg_func: Callable[[str], Column] = F.sum,
        block_rows: int = BLOCK_ROWS,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> Self:
        """Eagerly detect hot keys from ``key_counts``: key columns, then left and right row counts.

        A key may appear in multiple rows; ``agg_func`` aggregates its counts for each side.
        """
        *key_cols, left_col, right_col = (
            f"_{i}" for i in range(len(key_counts.columns))
        )
        hot_keys = (
            key_counts.toDF(*key_cols, left_col, right_col)
            .groupBy(F.xxhash64(*key_cols).alias("_key"))
            .agg(agg_func(left_col).alias("_left"), agg_func(right_col).alias("_right"))
            .filter(F.col("_left").cast("double") * F.col("_right") > block_rows**2)
            .withColumns(
                {side: F.ceil(F.col(side) / block_rows) for side in ("_left", "_right")}
            )
        )
        collected = hot_keys.limit(max_broadcast_keys + 1).toArrow()
        if collected.num_rows > max_broadcast_keys:
            return cls(materialize(hot_keys))
        if not collected.num_rows:
            return cls(None)
        return cls(F.broadcast(key_counts.sparkSession.createDataFrame(collected)))

    def join(self, left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        """Run the inner join with hot keys salted, scanning each side once."""
        if self.blocks is None:
            return left.join(right, [*on])
        _require_matching_key_types(left, right, on)
        salted_keys = [*on, "_left", "_right"]

        def num_blocks(side: str) -> Column:
            return F.coalesce(side, F.lit(1))

        def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
            """Hash each row to a block on its side and replicate it to the other side's blocks."""
            replicated = (
                skew_join(
                    df.withColumn("_key", F.xxhash64(*on)),
                    self.blocks,
                    ["_key"],
                    "left",
                )
                .withColumn(side, F.pmod(F.xxhash64(*df.columns), num_blocks(side)))
                .withColumn(
                    other_side,
                    F.explode(F.sequence(F.lit(0), num_blocks(other_side) - 1)),
                )
            )
            return repartition_without_coalescing(replicated.drop("_key"), salted_keys)

        joined = add_salt(left, "_left", "_right").join(
            add_salt(right, "_right", "_left"), salted_keys
        )
        return joined.drop("_left", "_right")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a salted inner join, scanning both sides twice: to detect hot keys, then to join.

    If the row counts per key are already known, use :class:`HotKeys` directly.
    """
    key_counts = left.select(*on, F.lit(1), F.lit(0)).union(
        right.select(*on, F.lit(0), F.lit(1))
    )
    return HotKeys.of(key_counts, block_rows=block_rows).join(left, right, on)


def repartition_without_coalescing(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Eagerly estimate the size of ``df`` and add a broadcast hint if it fits in ``max_bytes``.

    AQE would also switch to a broadcast join, but only after shuffling the other side.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    At most ``BLOOM_WORDS`` 64-bit words are broadcast, regardless of the number of keys. Each key
    sets two bits of one word; with 30 million keys, the false positive rate is about 5%.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(BLOOM_WORDS))
    mask = F.expr(f"shiftleft(1L, hash({key}, 1)) | shiftleft(1L, hash({key}, 2))")
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
