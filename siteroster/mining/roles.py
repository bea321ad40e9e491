"""Role mining: approximate each tenant's group-based access with a few overlapping roles.

A role is a set of users and a set of categories that all of those users can already access, so
adopting the roles grants no new access. Roles are selected by greedy set cover over
(user, category) pairs (Vaidya et al., "The Role Mining Problem", 2007).
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.audit.access import ACCESS_KEY, access_paths
from siteroster.functions.urls import extract_tenant
from siteroster.scaling.joins import (
    salted_join,
    skew_join,
    repartition_without_coalescing,
)
from siteroster.scaling.ordering import OrderedGroups, last_per_key
from siteroster.scaling.sets import SetFamily, fingerprint
from siteroster.sources.archive import GROUP_KEY, USER_KEY
from siteroster.workspace import materialize, stage

CATEGORY_KEY = ("site_url", "category_uid")

# A site's users with identical access form an equivalence class and are covered together.
_CELL_KEY = ["set_id", *CATEGORY_KEY]
_SELECTED_ROLES_SCHEMA = "tenant string, role string, weight bigint"
_MAJORITY_THRESHOLD = 0.75

MAX_CANDIDATES_IN_MEMORY = 200_000


def role_mining(
    memberships: DataFrame,
    grants: DataFrame,
    coverage: float = 0.95,
    max_candidates_in_memory: int = MAX_CANDIDATES_IN_MEMORY,
) -> DataFrame:
    """Return each tenant's roles, by descending ``new_pairs``, until ``coverage`` is reached.

    The output has one row per role and ``entry``: a ``user`` (with ``user_uid``) or a ``category``
    (with ``site_url`` and ``category_uid``). ``new_pairs`` counts the (user, category) pairs
    attributed to the role, and the ``coverage`` column is the cumulative fraction of the tenant's
    pairs, including this role. ``max_candidates_in_memory`` affects only performance.
    """
    user_access = (
        access_paths(materialize(memberships), grants).select(*ACCESS_KEY).distinct()
    )
    access_sets = SetFamily.of(user_access, USER_KEY, CATEGORY_KEY)
    users, user_classes, categories = _generate_candidate_roles(access_sets, grants)
    candidates = salted_join(user_classes, categories, ["role", "site_url"]).select(
        "*", extract_tenant()
    )
    selected = _greedy_set_cover(candidates, max_candidates_in_memory)

    totals = access_sets.owners.groupBy(extract_tenant()).agg(
        F.sum("size").alias("pairs")
    )
    ordered = OrderedGroups.of(selected, ["tenant"], [F.desc("new_pairs"), "role"])
    ordered = ordered.with_position("role_no", 1).with_total_before(
        "earlier", F.col("new_pairs")
    )
    roles = (
        skew_join(ordered.rows, totals, ["tenant"])
        .where(F.col("earlier") < coverage * F.col("pairs"))
        .withColumn("coverage", F.expr("(earlier + new_pairs) / pairs"))
    )
    entries = users.withColumn("entry", F.lit("user")).unionByName(
        categories.withColumn("entry", F.lit("category")), allowMissingColumns=True
    )
    return skew_join(entries, roles, ["role"]).select(
        "tenant", "role_no", "entry", "user_uid", *CATEGORY_KEY, "new_pairs", "coverage"
    )


def _generate_candidate_roles(
    access_sets: SetFamily, grants: DataFrame
) -> tuple[DataFrame, ...]:
    """Return each candidate ``role``'s users, user classes (with ``weight``) and categories.

    Candidates are seeded from each group's category set and from each individual category. A seed
    is assigned to every user who can access all of its categories. Seeds with identical users are
    merged into one role, even across different sites of a tenant.
    """
    seeds = SetFamily.of(grants, GROUP_KEY, CATEGORY_KEY)
    seed_key = ("site_url", "seed")
    singleton_seed = F.concat(F.lit("category "), "category_uid").alias("seed")
    seed_matches = access_sets.elements.select(singleton_seed, "set_id").union(
        seeds.subsets_of(access_sets)
    )
    seed_users = materialize(
        salted_join(access_sets.owners, materialize(seed_matches), ["set_id"])
    )
    seed_categories = seeds.elements.selectExpr(
        "site_url", "set_id as seed", "category_uid"
    ).union(seeds.elements.select("site_url", singleton_seed, "category_uid"))
    role_id = fingerprint("user_uid", "tenant").alias("role")
    roles = materialize(
        seed_users.select("*", extract_tenant()).groupBy(*seed_key).agg(role_id)
    )
    members = (
        skew_join(seed_users, roles, seed_key)
        .select("role", "set_id", *USER_KEY)
        .distinct()
    )
    user_classes = members.groupBy("role", "site_url", "set_id").agg(
        F.count("*").alias("weight")
    )
    return (
        members.select("role", "user_uid").distinct(),
        materialize(user_classes),
        materialize(
            skew_join(seed_categories, roles, seed_key)
            .select("role", *CATEGORY_KEY)
            .distinct()
        ),
    )


def _greedy_set_cover(
    candidates: DataFrame, max_candidates_in_memory: int
) -> DataFrame:
    """Return ``tenant, role, new_pairs`` for roles that together cover all candidate pairs.

    This is a parallel greedy set cover. In each round, every uncovered pair votes for its candidate
    role with the highest gain (the number of uncovered pairs it would cover). A role is selected
    if at least 75% of its uncovered pairs vote for it. Each tenant's best role always qualifies,
    as does any role that has little overlap with better ones.

    Large tenants are processed across the cluster, one round at a time. Once a tenant has few
    enough candidate rows left, a single task runs its remaining rounds with the same algorithm.
    """

    def select_best_per_cell(candidates: DataFrame, gains: DataFrame) -> DataFrame:
        return last_per_key(
            skew_join(candidates, gains, ["role"]), _CELL_KEY, ["gain", "role"]
        )

    candidates, pair_count = stage(candidates), F.sum("weight")
    selected = candidates.sparkSession.createDataFrame([], _SELECTED_ROLES_SCHEMA)
    while True:
        large_tenants = (
            candidates.groupBy("tenant")
            .count()
            .where(F.col("count") > max_candidates_in_memory)
        )
        small_tenant_rows = skew_join(
            candidates, large_tenants, ["tenant"], "left_anti"
        )
        selected = selected.union(
            _greedy_set_cover_in_memory(small_tenant_rows, max_candidates_in_memory)
        )
        if large_tenants.isEmpty():
            return materialize(
                selected.groupBy("tenant", "role").agg(pair_count.alias("new_pairs"))
            )
        candidates = skew_join(candidates, large_tenants, ["tenant"], "left_semi")
        votes = select_best_per_cell(
            candidates, candidates.groupBy("role").agg(pair_count.alias("gain"))
        )
        vote_counts = votes.groupBy("role", "gain").agg(pair_count.alias("votes"))
        covered = stage(
            select_best_per_cell(
                candidates,
                vote_counts.where(
                    F.col("votes") >= _MAJORITY_THRESHOLD * F.col("gain")
                ),
            )
        )
        selected = selected.union(covered.select(selected.columns))
        candidates = stage(
            candidates.join(covered.select(_CELL_KEY), _CELL_KEY, "left_anti")
        )


def _greedy_set_cover_in_memory(
    candidates: DataFrame, max_candidates_in_memory: int
) -> DataFrame:
    """Return the rows :func:`_greedy_set_cover` selects, for tenants that each fit in memory."""

    def cover_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(cell=pdf.groupby(_CELL_KEY).ngroup())
        selected = []
        while not pdf.empty:
            gain = pdf.groupby("role").weight.transform("sum")
            ranked = pdf.assign(gain=gain).sort_values(
                ["gain", "role"], ascending=False
            )
            votes = ranked.drop_duplicates("cell")
            is_selected = (
                votes.groupby("role").weight.transform("sum")
                >= _MAJORITY_THRESHOLD * votes.gain
            )
            selected.append(
                ranked[ranked.role.isin(votes.role[is_selected])].drop_duplicates(
                    "cell"
                )
            )
            pdf = pdf[~pdf.cell.isin(selected[-1].cell)]
        return pd.concat(selected)[["tenant", "role", "weight"]]

    num_buckets = (
        candidates.sparkSession.sparkContext.defaultParallelism
        + candidates.count() // max_candidates_in_memory
    )
    bucketed = repartition_without_coalescing(
        candidates.withColumn("load", F.pmod(F.xxhash64("tenant"), F.lit(num_buckets))),
        ["load"],
    )
    return bucketed.groupBy("load").applyInPandas(cover_bucket, _SELECTED_ROLES_SCHEMA)
