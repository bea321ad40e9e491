"""Mine collocations, scoring them with a sort-merge join over n-gram counts.

Scoring a phrase requires the counts of its prefixes and suffixes, and pruning it requires the
counts of its extensions. All of these are frequent phrases themselves. In prefix order (sorted by
words from the left), a phrase follows its prefixes and immediately precedes its right extensions.
The streams for each n-gram length therefore advance in lockstep, and a task only holds one record
per length. Suffix order (sorted from the right) does the same for suffixes and left extensions.

Both orders can be range-partitioned at any point, even among the phrases of one very common word.
Each record is replicated to every range that may contain its extensions, which adds at most one
record per length to each range.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.llm.phrase_counts import count_phrases
from siteroster.scaling.ordering import with_position
from siteroster.workspace import stage

SCORE_SCALE = 1_000_000
RANGE_RECORDS = 500_000

_SAMPLES_PER_RANGE = 20
_SPLITTER_BYTES = 100


def mine_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int | None = 2000,
) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score`` for the top phrases of ``text`` per ``lang``.

    Candidates have 2 to ``max_words`` words and occur ``a`` >= ``min_count`` times among the ``n``
    words of their language; see ``count_phrases`` for how occurrences are counted. Splitting a
    phrase gives two parts with counts ``l`` and ``r`` and scores floor(1,000,000 * a * a / (l * r))
    in exact arithmetic. The lowest-scoring split is used, with ties going to the first. A candidate
    is pruned if a longer one contains it and has at least ``nested_percent`` percent of its count.
    Ranks run from 1 to ``top``, by descending score, then descending ``a``, then phrase bytes.

    Null text is treated as empty and a null language as "und". Texts are never truncated, and
    duplicate rows are each counted. Ids and other columns are ignored. Empty input gives empty
    output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    counts_df = with_neighbour_counts(
        stage(count_phrases(documents, max_words, min_count))
    )
    scored_df = score_phrases(counts_df, nested_percent)
    ranked_df = with_position(
        scored_df, "rank", ["lang"], [F.desc("score"), F.desc("a"), "phrase"], 1
    )
    top_df = ranked_df if top is None else ranked_df.filter(F.col("rank") <= top)
    return top_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def with_neighbour_counts(
    counts_df: DataFrame, range_records: int = RANGE_RECORDS
) -> DataFrame:
    """Add ``prefixes``, ``suffixes`` and ``extension`` to materialized ``count_phrases`` output.

    The arrays hold the counts of the phrase's first and last 0, 1, 2... words, excluding the full
    phrase. ``extension`` is the highest count of any input phrase that extends it by one word at
    either end, or 0 if there is none.
    """
    num_records = counts_df.count()
    num_ranges = max(
        counts_df.sparkSession.sparkContext.defaultParallelism,
        num_records // range_records,
    )
    sample_fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_records, 1))
    records_df = counts_df.withColumn("extension", F.lit(0).cast("long"))
    words = F.array_remove(F.split("phrase", " "), "")
    for parts, key in (("prefixes", _key(words)), ("suffixes", _key(F.reverse(words)))):
        sample = (
            counts_df.sample(sample_fraction, seed=0)
            .select(F.substring(key, 1, _SPLITTER_BYTES))
            .collect()
        )
        keys = sorted({bytes(row[0]) for row in sample})
        records_df = _sort_merge_records(
            records_df, key, keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], parts
        )
    return records_df


def score_phrases(counts_df: DataFrame, nested_percent: int) -> DataFrame:
    """Prune nested candidates and return ``lang, phrase, a, l, r, n, score`` for the rest."""
    num_words = F.size("prefixes")

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19, 0)")

    def score_split(k: Column) -> Column:
        left = F.col("prefixes")[k]
        right = F.col("suffixes")[num_words - k]
        score = F.call_function(
            "div", a * a * SCORE_SCALE, to_decimal(left) * to_decimal(right)
        )
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    a = to_decimal(F.col("count"))
    extension = to_decimal(F.col("extension"))
    # Checking one-word extensions is enough: a longer phrase containing one is never more frequent.
    is_nested = (extension > 0) & (extension * 100 >= a * nested_percent)
    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), num_words - 1), score_split)
    )
    return (
        counts_df.filter((num_words >= 2) & ~is_nested)
        .withColumn("cut", min_split)
        .selectExpr(
            "lang", "phrase", "count a", "cut.l", "cut.r", "prefixes[0] n", "cut.score"
        )
    )


def _key(words: Column) -> Column:
    """Build a sort key from the language and words.

    Each component ends with a space, so a phrase's key is a prefix of its extensions' keys.
    """
    return F.concat(F.concat_ws(" ", F.hex("lang"), words), F.lit(" ")).cast("binary")


def _sort_merge_records(
    records_df: DataFrame, key: Column, splitters: Sequence[bytes], parts: str
) -> DataFrame:
    """Sort-merge records by ``key``, adding the column named ``parts`` and updating ``extension``."""
    keyed_df = records_df.withColumn("key", key)
    schema = keyed_df.withColumns(
        {"first": F.lit(0), "last": F.lit(0)}
    ).schema.toNullable()
    ranges_df = keyed_df.mapInArrow(partial(_with_ranges, splitters=splitters), schema)
    replicated_df = ranges_df.select(
        *keyed_df.columns,
        F.explode(F.sequence("first", "last")).alias("range"),
        (F.col("first") < F.col("last")).alias("is_split"),
    )
    sorted_df = replicated_df.repartitionById(
        len(splitters) + 1, "range"
    ).sortWithinPartitions("key")
    schema = sorted_df.withColumn(parts, F.array("count")).schema.toNullable()
    merge = partial(_merge_range, parts=parts)
    merged_df = stage(sorted_df.mapInArrow(merge, schema).drop("key", "range"))
    group_cols = merged_df.drop("extension", "is_split").columns
    deduplicated_df = (
        merged_df.filter("is_split")
        .groupBy(group_cols)
        .agg(F.max("extension").alias("extension"))
    )
    return (
        merged_df.filter("not is_split").drop("is_split").unionByName(deduplicated_df)
    )


def _with_ranges(
    batches: Iterator[pa.RecordBatch], splitters: Sequence[bytes]
) -> Iterator[pa.RecordBatch]:
    """Add the ``first`` and ``last`` range partitions that may hold a record or its extensions."""
    for batch in batches:
        keys = batch["key"].to_pylist()
        first = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
        # Every key ends with a space and "!" is the next byte, giving an exclusive upper bound.
        last = pa.array(
            [bisect_left(splitters, key[:-1] + b"!") for key in keys], pa.int32()
        )
        yield batch.append_column("first", first).append_column("last", last)


def _merge_range(
    batches: Iterator[pa.RecordBatch], parts: str
) -> Iterator[pa.RecordBatch]:
    """Merge one range partition, carrying each stream's current record over to the next batch."""
    carryover = []
    for batch in batches:
        records = pa.concat_batches(
            [*(previous.drop_columns(parts) for previous in carryover), batch]
        )
        keys, counts, extensions = (
            records[name].to_pylist() for name in ("key", "count", "extension")
        )
        prefix_counts, cursors = _merge_join_ngrams(keys, counts, extensions)
        extension_idx = records.schema.get_field_index("extension")
        updated = records.set_column(
            extension_idx, records.field(extension_idx), pa.array(extensions)
        )
        merged = updated.append_column(
            parts, pa.array(prefix_counts, pa.list_(pa.int64()))
        )
        carryover = [merged.take(cursors)]
        yield merged.take(np.delete(np.arange(len(keys)), cursors))
    yield from carryover


def _merge_join_ngrams(
    keys: list[bytes], counts: list[int], extensions: list[int]
) -> tuple[list[list[int]], list[int]]:
    """Merge-join sorted n-grams of all lengths, updating ``extensions`` in place with max counts.

    ``cursors[k]`` is the index of the current k-word record; it advances once the next record no
    longer extends it. Returns the counts of each record's key prefixes, and the final ``cursors``.
    """
    prefix_counts, cursors = [], []
    for i, key in enumerate(keys):
        while cursors and not key.startswith(keys[cursors[-1]]):
            cursors.pop()
        prefix_counts.append([counts[cursor] for cursor in cursors])
        if cursors:
            extensions[cursors[-1]] = max(extensions[cursors[-1]], counts[i])
        cursors.append(i)
    return prefix_counts, cursors
