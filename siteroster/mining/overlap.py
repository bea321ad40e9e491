"""Set similarity and containment between groups, based on their members."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.scaling.joins import HotKeys, salted_join, skew_join
from siteroster.scaling.ordering import last_per_key
from siteroster.scaling.sets import SetFamily, fingerprint
from siteroster.sources.archive import GROUP_KEY, USER_KEY
from siteroster.workspace import materialize, run_concurrently


def group_overlap(
    memberships: DataFrame, grants: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find same-site group pairs whose members have a Jaccard similarity >= ``threshold``."""
    member_sets = SetFamily.of(memberships, GROUP_KEY, USER_KEY)
    grant_hashes = grants.groupBy(*GROUP_KEY).agg(
        fingerprint("category_uid").alias("granted")
    )
    groups, pairs = run_concurrently(
        memberships.sparkSession,
        lambda: materialize(
            member_sets.owners.join(grant_hashes, [*GROUP_KEY], "left")
        ),
        lambda: materialize(member_sets.similar_pairs(threshold)),
    )
    left = groups.selectExpr(
        "set_id set_a", "group_uid group_a", "granted granted_a", "site_url"
    )
    right = groups.selectExpr("set_id set_b", "group_uid group_b", "granted granted_b")
    # Each set's groups are joined to the groups of all similar sets. Similarity is symmetric, so
    # one hot-key estimate covers both joins.
    left_counts = skew_join(pairs, left.groupBy("set_a").count(), ["set_a"])
    right_counts = right.select("set_b", F.lit(0), F.lit(1))
    hot_keys = HotKeys.of(
        left_counts.select("set_b", "count", F.lit(0)).union(right_counts)
    )
    return (
        hot_keys.join(hot_keys.join(pairs, left, ["set_a"]), right, ["set_b"])
        .filter("group_a < group_b")
        .selectExpr(
            "site_url",
            "group_a",
            "group_b",
            "size_a",
            "size_b",
            "shared as shared_members",
            "jaccard",
            "granted_a <=> granted_b as same_categories",
        )
    )


def similar_groups_across_sites(
    memberships: DataFrame, threshold: Fraction = Fraction(7, 10), min_members: int = 5
) -> DataFrame:
    """Find cross-site group pairs whose members have a Jaccard similarity >= ``threshold``."""
    member_sets = SetFamily.of(memberships, GROUP_KEY, ["user_uid"], min_members)
    left = member_sets.owners.selectExpr(
        "set_id set_a", "site_url site_a", "group_uid group_a"
    )
    right = member_sets.owners.selectExpr(
        "set_id set_b", "site_url site_b", "group_uid group_b"
    )

    # Join sites before groups to avoid generating, then discarding, identical same-site pairs.
    left_sites = left.drop("group_a").distinct()
    right_sites = right.drop("group_b").distinct()
    pairs = materialize(member_sets.similar_pairs(threshold, across="site_url"))
    pairs = salted_join(
        salted_join(pairs, left_sites, ["set_a"]), right_sites, ["set_b"]
    )
    pairs = materialize(pairs.filter("site_a < site_b"))
    pairs = salted_join(
        salted_join(pairs, left, ["set_a", "site_a"]), right, ["set_b", "site_b"]
    )
    return pairs.selectExpr(
        "site_a", "group_a", "site_b", "group_b", "shared as shared_members", "jaccard"
    )


def group_nesting_levels(memberships: DataFrame) -> DataFrame:
    """Compute each group's ancestor count, parents and depth in the member subset hierarchy."""
    member_sets = SetFamily.of(memberships, GROUP_KEY, USER_KEY)
    closure = materialize(
        member_sets.subsets_of(member_sets)
        .filter("set_a != set_b")
        .toDF("set_id", "above")
    )
    parent_edges = _transitive_reduction(closure)

    ancestor_groups = member_sets.owners.selectExpr("set_id as above", "group_uid")
    ancestor_counts = (
        skew_join(closure, ancestor_groups.groupBy("above").count(), ["above"])
        .groupBy("set_id")
        .agg(F.sum("count").alias("ancestor_count"))
    )
    parents = (
        salted_join(parent_edges, ancestor_groups, ["above"])
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("group_uid")).alias("parents"))
    )
    hierarchy = ancestor_counts.join(parents, "set_id").join(
        _compute_depths(parent_edges), "set_id"
    )
    return skew_join(member_sets.owners, hierarchy, ["set_id"], "left").select(
        *GROUP_KEY,
        F.zeroifnull("ancestor_count").alias("ancestor_count"),
        F.coalesce("parents", F.array()).alias("parents"),
        F.zeroifnull("depth").alias("depth"),
    )


def _transitive_reduction(closure: DataFrame) -> DataFrame:
    """Return the edges of a transitive relation that are not implied by a two-hop path.

    Among a set's ancestors, the one with the most ancestors is always a direct parent. Edges to
    that parent's ancestors are pruned first, which reduces a chain of any length without
    enumerating every two-hop path.
    """

    def get_implied_edges(edges: DataFrame) -> DataFrame:
        paths = salted_join(
            edges.toDF("set_id", "via"), closure.toDF("via", "above"), ["via"]
        )
        return paths.select("set_id", "above").distinct()

    ancestor_counts = closure.groupBy(F.col("set_id").alias("above")).count()
    nearest = last_per_key(
        skew_join(closure, ancestor_counts, ["above"]), ["set_id"], ["count", "above"]
    )
    remaining = materialize(
        closure.subtract(
            get_implied_edges(materialize(nearest.select("set_id", "above")))
        )
    )
    return materialize(remaining.subtract(get_implied_edges(remaining)))


def _compute_depths(edges: DataFrame) -> DataFrame:
    """Compute the length of the longest path from each set to a root, using path doubling."""
    roots = edges.select("above").subtract(edges.select("set_id"))
    root_paths = roots.selectExpr("above", "string(null)", "0")
    paths = materialize(edges.withColumn("depth", F.lit(1)).union(root_paths))
    while not (active_paths := paths.filter("above is not null")).isEmpty():
        next_hops = paths.toDF("above", "beyond", "further")
        extended_paths = salted_join(active_paths, next_hops, ["above"])
        paths = materialize(
            paths.filter("above is null")
            .union(extended_paths.selectExpr("set_id", "beyond", "depth + further"))
            .groupBy("set_id", "above")
            .agg(F.max("depth").alias("depth"))
        )
    return paths.drop("above")
