"""Link 64-bit codes within a small Hamming distance using a binary trie self-join.

The trie is traversed in node pairs. Descending to children with different bits adds one mismatch.
A pair is pruned once it exceeds the maximum distance or one of its nodes is empty.

By the pigeonhole principle, two codes within distance k match on one of k + 1 disjoint bit
segments. One trie is built per segment, from the codes rotated to start with that segment, so
traversal can start below it with each node paired only with itself. Spark splits oversized node
pairs at increasing depths until they are small enough for a single task to traverse to the leaves.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.functions.pieces import union_components
from siteroster.scaling.joins import skew_join, repartition_without_coalescing
from siteroster.workspace import stage

BITS = 64
CODES_PER_PAIR = 20_000

# The side of a node pair that a code belongs to. A node paired with itself uses _BOTH.
_BOTH, _LEFT, _RIGHT = 0, 1, 2
_LEVELS_PER_SHUFFLE = 6
_PAIR_BATCH_SIZE = 100_000


def hamming_edges(
    codes: DataFrame, max_distance: int, codes_per_pair: int = CODES_PER_PAIR
) -> DataFrame:
    """Return ``code, hub`` edges with the same components as all pairs within ``max_distance``.

    ``codes`` must have distinct ``code`` values and is read several times. Each task emits one edge
    per linked code, to the smallest code in its local connected component, so a dense cluster never
    produces all of its pairs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be between 0 and {BITS - 1}")
    pairs = reduce(
        DataFrame.union, _split_node_pairs(codes, max_distance, codes_per_pair)
    )
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(pairs.count() / codes_per_pair))
    return (
        repartition_without_coalescing(
            pairs.withColumn("load", F.pmod("pair", F.lit(num_buckets))), ["load"]
        )
        .groupBy("load")
        .applyInArrow(
            lambda bucket: _build_edges(bucket, max_distance), "code long, hub long"
        )
    )


def _split_node_pairs(
    codes: DataFrame, max_distance: int, codes_per_pair: int
) -> Iterator[DataFrame]:
    """Yield, for each successive depth, the codes of the node pairs that fit in a single task.

    Each row is a code under one node of a pair. ``flips`` is the XOR mask between the two nodes.
    """
    depth = BITS // (max_distance + 1)
    rotations = F.array(
        *(_rotate_left(F.col("code"), trie * depth) for trie in range(max_distance + 1))
    )
    rows = codes.select(
        "code",
        F.posexplode(rotations).alias("trie", "path"),
        F.lit(0).cast("long").alias("flips"),
    )
    output_columns = ("pair", "side", "path", "code")
    while True:
        node = F.shiftrightunsigned("path", BITS - depth)
        paired_node = node.bitwiseXOR(F.col("flips"))
        side = (
            F.when(node == paired_node, _BOTH)
            .when(node < paired_node, _LEFT)
            .otherwise(_RIGHT)
        )
        pair_id = F.xxhash64("trie", F.lit(depth), F.least(node, paired_node), "flips")
        rows = rows.withColumns({"pair": pair_id, "side": side})
        has_both_sides = (F.min("side") == _BOTH) | (F.min("side") < F.max("side"))
        pair_sizes = rows.groupBy("pair").agg(
            F.count("*").alias("size"), has_both_sides.alias("alive")
        )
        oversized_pairs = stage(pair_sizes.filter(F.col("size") > codes_per_pair))
        if depth == BITS or oversized_pairs.isEmpty():
            yield rows.select(*output_columns)
            return
        yield skew_join(rows, oversized_pairs, ["pair"], "anti").select(*output_columns)
        levels = min(_LEVELS_PER_SHUFFLE, BITS - depth)
        flip_masks = [
            mask for mask in range(1 << levels) if mask.bit_count() <= max_distance
        ]
        rows = stage(
            skew_join(rows, oversized_pairs.filter("alive"), ["pair"], "semi")
            .withColumn("step", F.explode(F.lit(flip_masks)))
            .withColumn("flips", F.shiftleft("flips", levels) + F.col("step"))
            .filter(F.bit_count("flips") <= max_distance)
            .select("code", "trie", "path", "flips")
        )
        depth += levels


def _rotate_left(code: Column, bits: int) -> Column:
    return F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, -bits % BITS))


def _build_edges(bucket: pa.Table, max_distance: int) -> pa.Table:
    pair, side, path, code = (
        bucket[name].to_numpy() for name in ("pair", "side", "path", "code")
    )
    sort_order = np.lexsort((path.view(np.uint64), side, pair))
    pair = pair[sort_order]
    side = side[sort_order]
    path = path[sort_order]
    unique_codes, code_indices = np.unique(code[sort_order], return_inverse=True)

    starts = np.flatnonzero(
        np.r_[True, (pair[1:] != pair[:-1]) | (side[1:] != side[:-1])]
    )
    stops = np.r_[starts[1:], len(pair)]
    self_pairs = np.flatnonzero(side[starts] == _BOTH)
    cross_pairs = np.flatnonzero(
        (side[starts[:-1]] == _LEFT) & (pair[starts[:-1]] == pair[starts[1:]])
    )
    left = np.r_[self_pairs, cross_pairs]
    right = np.r_[self_pairs, cross_pairs + 1]
    trie_ranges = np.array([starts[left], stops[left], starts[right], stops[right]])

    roots = np.arange(len(unique_codes))
    for a, b in find_near_leaf_pairs(path, trie_ranges, max_distance):
        roots = union_components(roots, code_indices[a], code_indices[b])
    is_linked = np.bincount(roots, minlength=len(roots))[roots] > 1
    return pa.table(
        {"code": unique_codes[is_linked], "hub": unique_codes[roots[is_linked]]}
    )


def find_near_leaf_pairs(
    paths: np.ndarray, trie_ranges: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices i < j of paths within ``max_distance``, one from each paired trie.

    Each trie, and therefore each of its nodes, is a range of ``paths`` in ascending unsigned order.
    ``trie_ranges`` has one column per pair: the start and stop of the first trie, followed by those
    of the second, which must be the same trie or a later one.
    """
    cumulative_ones = [
        np.r_[0, np.cumsum((paths >> (BITS - 1 - depth)) & 1)] for depth in range(BITS)
    ]
    stack = [(0, np.vstack([trie_ranges, np.zeros_like(trie_ranges[0])]))]
    while stack:
        depth, (a, a_stop, b, b_stop, distance) = stack.pop()
        if depth == BITS:
            yield a, b
            continue
        a_split = a_stop - (cumulative_ones[depth][a_stop] - cumulative_ones[depth][a])
        b_split = b_stop - (cumulative_ones[depth][b_stop] - cumulative_ones[depth][b])
        children = np.hstack(
            [
                [a, a_split, b, b_split, distance],
                [a_split, a_stop, b_split, b_stop, distance],
                [a, a_split, b_split, b_stop, distance + 1],
                [a_split, a_stop, b, b_split, distance + 1],
            ]
        )
        a, a_stop, b, b_stop, distance = children
        # The last condition drops symmetric duplicates and single leaves paired with themselves.
        candidates = children[
            :,
            (distance <= max_distance) & (a < a_stop) & (b < b_stop) & (a < b_stop - 1),
        ]
        for offset in range(0, candidates.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, candidates[:, offset : offset + _PAIR_BATCH_SIZE]))
