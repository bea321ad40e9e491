"""Build training batches that minimise padding for a given number of length buckets."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.llm.columns import pack_row, unpack_row
from siteroster.scaling.ordering import with_position
from siteroster.workspace import stage


def pack_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    order: Sequence[Column | str] = ("doc_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign every token of ``lengths``, a table of ``doc_id, n_tokens``, to a padded batch.

    A document longer than ``max_length`` is split into several sequences, so the length histogram
    has at most that many entries. Each sequence is padded up to the next of at most ``buckets``
    optimal boundaries. Within a bucket, sequences are sorted by ``order``, then by id, and fill
    batches of at most ``batch_tokens``, including padding. Batches are numbered across buckets by
    their first sequence, so training in ``batch_id`` order follows ``order`` rather than length.

    The result has one row per sequence: ``doc_id, piece, token_start, n_tokens, padded_length,
    batch_id, slot``. A document whose length is 0, null or negative gets one row with no tokens and
    no batch. Duplicate rows are packed separately, null ids sort first, and empty input returns no
    rows.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    token_start = F.col("piece") * max_length
    total_tokens = F.col("total")
    sequences = stage(
        lengths.select(
            pack_row(carry),
            F.struct(*order).alias("order"),
            F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total"),
        )
        .withColumn("pieces", F.greatest(F.ceil(total_tokens / max_length), F.lit(1)))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumns(
            {
                "token_start": token_start,
                "n_tokens": F.least(total_tokens - token_start, F.lit(max_length)),
            }
        )
        .drop("total", "pieces")
    )
    non_empty_df = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets)

    def lookup_by_bucket(values: Sequence[int]) -> Column:
        return F.get(F.lit(list(values)).cast("array<long>"), "bucket")

    lower_boundaries = F.filter(
        F.lit(boundaries).cast("array<long>"),
        lambda boundary: boundary < F.col("n_tokens"),
    )
    bucketed_df = non_empty_df.withColumn("bucket", F.size(lower_boundaries))
    sort_keys = ["order", "row.doc_id", "piece"]
    batch_size = lookup_by_bucket([batch_tokens // boundary for boundary in boundaries])
    batch_columns = {
        "padded_length": lookup_by_bucket(boundaries),
        "batch": F.floor(F.col("place") / batch_size),
        "slot": F.col("place") % batch_size,
    }
    assigned_df = with_position(bucketed_df, "place", ["bucket"], sort_keys)
    assigned_df = stage(assigned_df.withColumns(batch_columns))
    batch_ids_df = with_position(
        assigned_df.filter("slot = 0"), "batch_id", [], [*sort_keys, "bucket", "batch"]
    )
    batched_df = assigned_df.join(
        batch_ids_df.select("bucket", "batch", "batch_id"), ["bucket", "batch"]
    )
    result_df = batched_df.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )
    return unpack_row(
        result_df,
        "piece",
        "token_start",
        "n_tokens",
        "padded_length",
        "batch_id",
        "slot",
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket boundaries that minimise total padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded size of the j shortest lengths in
    at most k buckets. The last bucket ends at the j-th length and starts wherever the total cost is
    lowest.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[:, 0] = 0
    best_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], best_start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = best_start[buckets + 1 - len(boundaries), end]
    return boundaries[::-1]
