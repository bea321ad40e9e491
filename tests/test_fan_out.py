"""Skew tests for reports where one group or member set fans out to over a million rows."""

from math import comb

from pyspark.sql import functions as F

from siteroster.audit import access
from siteroster.mining.overlap import group_overlap
from siteroster.plans.extraction import Extraction
from tests.builders import SITE, detail, frame, listing, memberships, site_list


def rows_per_task(df):
    counts = df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    return [row["count"] for row in counts.collect()]


def test_overlap_pairs_of_many_identical_groups_are_complete_and_not_skewed(spark):
    groups = {f"equal{n}": "abc" for n in range(2100)} | {
        f"near{n}": "abcd" for n in range(30)
    }
    grants = frame(spark, "site_url string, group_uid string, category_uid string", [])
    row_counts = rows_per_task(
        group_overlap(memberships(spark, groups | {"apart": "xy"}), grants)
    )
    assert sum(row_counts) == comb(2130, 2) and max(row_counts) < sum(row_counts) * 0.6


def test_access_paths_of_large_group_are_complete_and_not_skewed(spark):
    users = [f"u{n}" for n in range(3100)]
    categories = [f"c{n}" for n in range(1100)]
    pages = [
        listing(1, ["all", "all", "few", "lost"]),
        detail(2, "all", users * 2, categories),
    ]
    captures = frame(
        spark, "captures", [*pages, detail(3, "few", ["u1"], ["c1", "c2"])]
    )
    extraction = Extraction.run(site_list(spark, SITE), captures).materialized()
    row_counts = rows_per_task(access._extraction_access_paths(extraction))
    assert (
        sum(row_counts) == 3100 * 1100 + 2 and max(row_counts) < sum(row_counts) * 0.6
    )
