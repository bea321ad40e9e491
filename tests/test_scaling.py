"""Test skew-resistant operations against their naive equivalents."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siteroster.audit.access import access_paths
from siteroster.scaling.components import with_component
from siteroster.scaling.joins import (
    HotKeys,
    apply_bloom_filter,
    broadcast_if_small,
    salted_join,
    skew_join,
)
from siteroster.scaling.ordering import OrderedGroups
from siteroster.scaling.sets import BITMAP_WORDS, SetFamily
from siteroster.workspace import materialize, stage
from tests.builders import frame
from tests.support import (
    assert_same_rows,
    to_multiset,
    executed_plan,
    count_rows_read,
    settings,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 7."""
    return spark.range(0, 6000, 1, 8).selectExpr(
        "id",
        "if(id % 3 > 0, 7, id % 50) as key",
        "nullif(pmod(hash(id), 20), 0) as tied",
        "if(id % 1500 < 2, id, null) as rare",
    )


def test_ordered_groups_match_window_functions(lopsided):
    order = [F.desc("tied"), "id"]
    window = Window.partitionBy("key").orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    ordered_groups = (
        OrderedGroups.of(lopsided, ["key"], order)
        .with_position("position", start=1)
        .with_total_before("total", F.col("rare"))
        .with_previous("previous", F.col("rare"))
        .with_next("next", F.col("rare"))
    )
    expected_df = lopsided.select(
        "*",
        F.row_number().over(window),
        F.zeroifnull(F.sum("rare").over(preceding_window)),
        F.last("rare", ignorenulls=True).over(preceding_window),
        F.first("rare", ignorenulls=True).over(following_window),
    )
    assert_same_rows(ordered_groups.rows, expected_df)


def test_skewed_group_is_sorted_across_multiple_tasks(lopsided):
    ordered_df = (
        OrderedGroups.of(lopsided, ["key"], ["id"]).with_position("position").rows
    )
    rows_per_task = to_multiset(
        ordered_df.withColumn("task", F.spark_partition_id()).filter("key = 7"), "task"
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(spark, lopsided, how):
    counts_df = lopsided.groupBy("key").count().filter("key % 2 = 1")
    low_skew_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_threshold_conf):
        baseline_df = lopsided.join(counts_df, "key", how).groupBy("key").sum()
        skew_join_df = skew_join(lopsided, counts_df, ["key"], how).groupBy("key").sum()
        assert "skew=true" not in executed_plan(baseline_df)
        assert "skew=true" in executed_plan(skew_join_df)
    assert_same_rows(skew_join_df, baseline_df)


def test_skew_join_rejects_mismatched_key_types(lopsided):
    with pytest.raises(TypeError, match="key"):
        skew_join(lopsided, lopsided.selectExpr("int(key) as key"), ["key"])


@pytest.mark.parametrize(
    ("block_rows", "broadcast_up_to", "tasks"),
    [(20, "-1", 8), (20, "10m", 8), (1000, "-1", 1)],
)
def test_salted_join_distributes_high_fanout_key(
    spark, lopsided, block_rows, broadcast_up_to, tasks
):
    small_df = lopsided.filter("id < 45").selectExpr("key", "id as other")
    joined_df = salted_join(lopsided, small_df, ["key"], block_rows)
    assert_same_rows(joined_df, lopsided.join(small_df, "key"))
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key = 7")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
        assert len(to_multiset(hot_key_df, "task")) == tasks


def test_salted_join_scans_each_side_once_to_count_keys(spark, lopsided):
    left_df = stage(lopsided)
    right_df = stage(lopsided.filter("id < 45").selectExpr("key", "id as other"))
    assert (
        count_rows_read(spark, lambda: salted_join(left_df, right_df, ["key"], 20))
        == 6000 + 45
    )


@pytest.mark.parametrize("max_broadcast_keys", [1, 100])
def test_inaccurate_hot_key_counts_do_not_affect_join_result(
    spark, lopsided, max_broadcast_keys
):
    inaccurate_counts = [
        (7, 30, 900),
        (7, 500, 1),
        (3, 90, 90),
        (6, None, 9),
        (None, 70, 70),
        (-1, 70, 70),
    ]
    counts_df = spark.createDataFrame(
        inaccurate_counts, "key long, left long, right long"
    )
    hot_keys = HotKeys.of(counts_df, F.max, 20, max_broadcast_keys)
    small_df = lopsided.filter("id < 45").selectExpr(
        "nullif(key, 9) as key", "id % 4 as other"
    )
    joined_df = hot_keys.join(lopsided, small_df, ["key"])
    assert_same_rows(hot_keys.blocks.drop("_key"), [(25, 45), (5, 5), (4, 4), (4, 4)])
    assert_same_rows(joined_df, lopsided.join(small_df, "key"))
    assert ("Broadcast" in executed_plan(joined_df)) == (max_broadcast_keys >= 4)
    with pytest.raises(TypeError):
        hot_keys.join(lopsided, small_df.selectExpr("int(key) as key"), ["key"])


def test_no_task_produces_over_a_quarter_of_large_group_access_paths(spark):
    group_exprs = ("'site' as site_url", "'everyone' as group_uid")
    members_df = materialize(
        spark.range(50_000).selectExpr(*group_exprs, "string(id) as user_uid")
    )
    grants_df = spark.range(40).selectExpr(*group_exprs, "string(id) as category_uid")
    paths_df = access_paths(members_df, grants_df).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = [row["count"] for row in paths_df.groupBy("task").count().collect()]
    assert (
        sum(rows_per_task) == 2_000_000 and max(rows_per_task) <= sum(rows_per_task) / 4
    )


def test_broadcast_if_small_respects_size_limit(spark, lopsided):
    for max_bytes, is_broadcast in ((10_000, True), (100, False)):
        joined_df = lopsided.join(broadcast_if_small(spark.range(100), max_bytes), "id")
        assert ("Broadcast" in executed_plan(joined_df)) == is_broadcast


def test_bloom_filter_drops_unmatched_rows_before_shuffle(spark, lopsided):
    scanned_df = lopsided.withColumn("scanned_by", F.spark_partition_id())
    filtered_df = apply_bloom_filter(scanned_df, spark.range(0, 6000, 10), "id")
    same_partition_df = filtered_df.filter(
        F.col("scanned_by") == F.spark_partition_id()
    )
    assert_same_rows(same_partition_df.select("id"), zip(range(0, 6000, 10)))


@pytest.fixture
def sets():
    rng = random.Random(0)
    weights = [1 / (1 + element) for element in range(14)]
    return [
        set(rng.choices(range(14), weights, k=rng.randint(1, 20))) for _ in range(80)
    ]


def build_set_family(spark, sets):
    rows = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    return SetFamily.of(
        frame(spark, "owner int, element int", rows), ["owner"], ["element"]
    )


def expand_to_owners(pairs_df, family):
    for side in "ab":
        owners_df = family.owners.selectExpr(
            f"set_id as set_{side}", f"owner as {side}"
        )
        pairs_df = pairs_df.join(owners_df, f"set_{side}")
    return pairs_df


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
def test_similar_pairs_match_brute_force_jaccard(spark, sets, threshold):
    family = build_set_family(spark, sets)
    expected = [
        (a, b, len(left), len(left & right))
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if a != b and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    actual_df = expand_to_owners(family.similar_pairs(threshold), family).filter(
        "a != b"
    )
    assert_same_rows(actual_df.select("a", "b", "size_a", "shared"), expected)


def test_subsets_match_brute_force(spark, sets):
    family = build_set_family(spark, sets)
    expected = [
        (a, b)
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if left <= right
    ]
    assert_same_rows(
        expand_to_owners(family.subsets_of(family), family).select("a", "b"), expected
    )


def test_connected_components_match_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    node_ids = rng.sample(range(10**6), 1500)
    chain_edges = [
        (node_ids[n + step], node_ids[n]) for n in range(1499) for step in (0, 1)
    ]
    star_edges = [(-n, -1) for n in range(1, 1500)]
    random_edges = [
        (10**6 + rng.randrange(400), 10**6 + rng.randrange(400)) for _ in range(400)
    ]
    edges = chain_edges + star_edges + random_edges

    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for left, right in edges:
        parent[find_root(("left", left))] = find_root(("right", right))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges_df = frame(spark, "a int, b int", edges)
        labelled_edges = with_component(
            edges_df, ["a"], ["b"], edges_in_memory=100
        ).collect()
    assert to_multiset(row[:2] for row in labelled_edges) == to_multiset(edges)
    label_pairs = {
        (row.component_id, find_root(("left", row.a))) for row in labelled_edges
    }
    actual, expected = zip(*label_pairs, strict=True)
    assert len(label_pairs) == len(set(actual)) == len(set(expected))


def test_subsets_spanning_multiple_bitmaps(spark, many_tasks):
    bitmap_bits = 64 * BITMAP_WORDS
    sets = [
        set(range(size))
        for size in (1, 63, 64, 65, bitmap_bits, bitmap_bits + 1, 2 * bitmap_bits + 5)
    ]
    sets += [sets[-1] - {missing} for missing in (63, bitmap_bits, 2 * bitmap_bits)]
    rows = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    family = SetFamily.of(
        spark.createDataFrame(rows, "owner int, item int"), ["owner"], ["item"]
    )
    owner_by_set_id = {row.set_id: row.owner for row in family.owners.collect()}
    actual = [
        (owner_by_set_id[a], owner_by_set_id[b])
        for a, b in family.subsets_of(family).collect()
    ]
    owners = range(len(sets))
    assert sorted(actual) == [
        (a, b) for a in owners for b in owners if sets[a] <= sets[b]
    ]
