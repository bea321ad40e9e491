"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from siteroster.audit import estimates
from siteroster.workspace import materialize
from tests.builders import SITE, archive
from tests.support import assert_same_rows, to_multiset, run_query, run_sql


def test_distinct_users_are_within_five_percent(spark, data_root):
    exact = run_sql(
        data_root / "sf0.1",
        """SELECT coalesce(tenant, 'all.tenants'), coalesce(month, 'all'), count(DISTINCT user_uid)
        FROM (SELECT *, strftime(saved_on, '%Y-%m') AS month FROM ordered_runs)
        JOIN run_memberships USING (run_id) GROUP BY CUBE (tenant, month)""",
        "ordered_runs",
        "run_memberships",
    )
    result = run_query(spark, "approx_distinct_users", data_root / "sf0.1")
    estimated = {
        (tenant, period): count for tenant, period, count in to_multiset(result)
    }
    assert len(estimated) == exact.num_rows
    for tenant, period, count in to_multiset(exact):
        assert abs(estimated[tenant, period] - count) <= max(2, 0.05 * count)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    column_exprs = ("0L as run_id", f"'{SITE}' as site_url", "string(id) as user_uid")
    users = materialize(spark.range(300_000).selectExpr(*column_exprs))
    large_archive = replace(archive(spark, [{}]), all_users=users)
    sketches = estimates.user_sketches(large_archive)
    assert sketches.select(F.length("sketch")).first()[0] < 2**14 + 100
    estimated = [
        row.user_estimate for row in estimates.distinct_users(sketches).collect()
    ]
    assert estimated == pytest.approx([300_000] * 4, rel=0.05)


def test_size_quantile_rank_error_is_within_half_a_percent(spark, data_root):
    exact = run_sql(
        data_root / "sf0.1",
        """SELECT date_trunc('month', saved_on)::DATE, count(*)
        FROM ordered_runs JOIN run_memberships USING (run_id)
        GROUP BY saved_on, run_id, group_uid""",
        "ordered_runs",
        "run_memberships",
    )
    sizes_by_month = defaultdict(list)
    for month, size in to_multiset(exact).elements():
        sizes_by_month[month].append(size)
    result = to_multiset(
        run_query(spark, "approx_group_size_quantiles", data_root / "sf0.1")
    )
    assert {row[:2] for row in result} == {
        (month, p) for month in sizes_by_month for p in (50, 90, 99)
    }
    for month, percentile, count, estimate in result:
        sizes = sizes_by_month[month]
        assert count == len(sizes) and estimate in sizes
        assert (
            sum(size < estimate for size in sizes)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(size <= estimate for size in sizes)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_frequent_members_are_exact_despite_bucket_collisions(spark):
    user_uids = (
        ["at"] * 10 + ["under"] * 9 + ["over"] * 11 + [f"u{n}" for n in range(70)]
    )
    users = archive(spark, [{"g": user_uids, "blanks": ["", None] * 20}]).all_users
    result = estimates.frequent_members(users, one_in=10, buckets=4)
    assert_same_rows(result, [("at", 10, 100), ("over", 11, 100)])
