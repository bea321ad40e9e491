"""Validate mining results against brute-force baselines, and models against held-out labels."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import combinations, product

import pandas as pd
import pytest
from pyspark.sql import functions as F
from siteroster.mining import clusters, overlap, queries, roles, rules
from siteroster.scaling.sets import SetFamily
from siteroster.sources.archive import GROUP_KEY, Archive
from siteroster.sources.tables import read_table
from tests.builders import OTHER_SITE, SITE, frame, memberships
from tests.support import assert_same_rows, to_multiset, run_sql


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_nesting_has_no_depth_limit_and_equal_groups_are_siblings(spark):
    groups = {f"g{size:02}": range(size) for size in range(1, 41)}
    groups |= {"twin": range(40), "side": [0, 99]}
    expected = [("g40", 0, [], 0), ("twin", 0, [], 0), ("side", 0, [], 0)]
    expected += [("g39", 2, ["g40", "twin"], 1), ("g01", 41, ["g02", "side"], 39)]
    expected += [
        (f"g{size:02}", 41 - size, [f"g{size + 1:02}"], 40 - size)
        for size in range(2, 39)
    ]
    assert_same_rows(
        overlap.group_nesting_levels(memberships(spark, groups)).drop("site_url"),
        expected,
    )


def test_similar_groups_are_paired_only_across_sites(spark):
    rng = random.Random(0)
    groups = {
        (site, str(group)): set(rng.sample("abcdefg", rng.randint(4, 7)))
        for site, count in (("big", 40), ("small", 5), ("tiny", 2))
        for group in range(count)
    }
    expected = [
        (*a, *b, len(groups[a] & groups[b]), jaccard)
        for a, b in combinations(sorted(groups), 2)
        if a[0] != b[0] and min(len(groups[a]), len(groups[b])) >= 5
        if (jaccard := len(groups[a] & groups[b]) / len(groups[a] | groups[b])) >= 0.7
    ]
    rows = [(*group, user) for group, users in groups.items() for user in users]
    memberships_df = frame(
        spark, "site_url string, group_uid string, user_uid string", rows
    )
    assert len(expected) > 20
    assert_same_rows(overlap.similar_groups_across_sites(memberships_df), expected)


def test_near_duplicate_groups_on_same_site_are_not_compared(spark):
    memberships_df = memberships(spark, {f"g{n}": [*"abcdef", n] for n in range(50)})
    family = SetFamily.of(memberships_df, GROUP_KEY, ["user_uid"])
    assert family.similar_pairs(Fraction(7, 10), across="site_url").isEmpty()


def test_accounts_link_across_renames_but_not_blanks_accents_or_tenants(spark):
    other_tenant_site = SITE.replace("acme", "other")
    rows = [
        (SITE, "c", "José  Silva"),
        (OTHER_SITE, "b", " JOSE\N{COMBINING ACUTE ACCENT}\N{IDEOGRAPHIC SPACE}SILVA"),
        (SITE, "b", "Jo Reis"),
        (SITE, "a", "jo reis"),
        (SITE, "d", "Jose Silva"),
        (SITE, "e", " "),
        (SITE, "f", ""),
        (SITE, "f", None),
        (other_tenant_site, "z", "Jo Reis"),
    ]
    users = frame(spark, "site_url string, user_uid string, user_name string", rows)
    expected = [(uid, "a", 3) for uid in "abc"] + [(uid, uid, 1) for uid in "defz"]
    assert_same_rows(clusters.linked_accounts(users).drop("tenant"), expected)


@pytest.mark.parametrize("wide_above", [0, 5, 100])
def test_association_rules_are_independent_of_wide_account_threshold(spark, wide_above):
    rng = random.Random(0)
    groups = {
        name: {user for user in range(14) if rng.random() < 0.3 + user / 20}
        for name in "abcdefghi"
    }
    all_users = set().union(*groups.values())
    expected = []
    for antecedent, consequent in product(
        [*combinations(groups, 1), *combinations(groups, 2)], groups
    ):
        antecedent_users = set.intersection(*(groups[name] for name in antecedent))
        support = len(antecedent_users & groups[consequent])
        if (
            consequent not in antecedent
            and support >= 5
            and 5 * support >= 4 * len(antecedent_users)
        ):
            confidence = support / len(antecedent_users)
            lift = confidence / (len(groups[consequent]) / len(all_users))
            expected.append((SITE, antecedent, consequent, support, confidence, lift))
    assert len(expected) > 20
    assert_same_rows(
        rules.membership_rules(memberships(spark, groups), wide_above=wide_above),
        expected,
    )


def test_roles_meet_coverage_target_without_granting_new_access(spark, data_root):
    data_dir = data_root / "sf0.01"
    paths = to_multiset(
        run_sql(
            data_dir,
            "SELECT tenant, user_uid, site_url, category_uid, group_uid FROM current_paths",
            "current_paths",
        )
    )
    users = defaultdict(list)
    categories = defaultdict(list)
    reported_coverage = Counter()
    for row in queries.role_mining(spark, str(data_dir)).collect():
        reported_coverage[row.tenant] = max(reported_coverage[row.tenant], row.coverage)
        if row.entry == "user":
            users[row.tenant, row.role_no].append(row.user_uid)
        else:
            categories[row.tenant, row.role_no].append((row.site_url, row.category_uid))

    existing_access = {path[:4] for path in paths}
    role_access = {
        (tenant, user, *category)
        for tenant, role in users
        for user, category in product(users[tenant, role], categories[tenant, role])
    }
    assert role_access <= existing_access
    covered_counts = Counter(tenant for tenant, *_ in role_access)
    for tenant, pair_count in Counter(tenant for tenant, *_ in existing_access).items():
        assert covered_counts[tenant] / pair_count >= reported_coverage[tenant] >= 0.95
    assert len(users) < 0.75 * len({(site, group) for _, _, site, _, group in paths})


def test_task_local_and_distributed_vote_counts_produce_same_roles(spark, data_root):
    current = Archive.read(spark, str(data_root / "sf0.001")).current()
    task_local_roles = roles.role_mining(current.memberships, current.grants)
    assert_same_rows(
        roles.role_mining(current.memberships, current.grants, 0.95, 40),
        task_local_roles,
    )


def test_role_mining_recovers_known_roles_across_sites(spark):
    known_roles = {"x": ("abcd", "123"), "y": ("cdef", "45")}
    membership_rows, grant_rows = [], []
    for site, (role, (users, categories)) in product(
        [SITE, OTHER_SITE], known_roles.items()
    ):
        membership_rows += [(site, role + user, user) for user in users]
        grant_rows += [
            (site, role + user, uid) for user, uid in product(users, categories)
        ]
    mined_roles = roles.role_mining(
        frame(
            spark, "site_url string, group_uid string, user_uid string", membership_rows
        ),
        frame(
            spark, "site_url string, group_uid string, category_uid string", grant_rows
        ),
        coverage=1.0,
    )
    entries = mined_roles.select("role_no", F.coalesce("user_uid", "category_uid"))
    assert_same_rows(entries, [*product([1], "abcd123123"), *product([2], "cdef4545")])
