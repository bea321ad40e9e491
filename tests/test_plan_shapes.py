"""Tests for physical plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest

from siteroster import catalog
from siteroster.crawl.history import filter_captures_by_id
from siteroster.sources.tables import read_table
from siteroster.workspace import materialize, new_temp_path, get_shared_folder
from tests.support import executed_plan


@pytest.fixture
def plan(spark, data_root):
    return lambda name: executed_plan(
        catalog.queries()[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "passes"), [("group_users", 2), ("html_container_items", 1)]
)
def test_each_page_is_parsed_once_before_any_shuffle(plan, name, passes):
    parse_subplans = re.findall(r"MapInArrow.*?FileScan", plan(name), re.DOTALL)
    assert len(parse_subplans) == passes
    assert not any("Exchange" in subplan for subplan in parse_subplans)


def test_page_type_filter_is_pushed_down_before_parsing(plan):
    (subplan,) = re.findall(r"MapInArrow.*?FileScan", plan("extract_groups"), re.DOTALL)
    assert re.search(r"Filter .*EndsWith\(url", subplan)
    assert re.search(
        r"PushedFilters: \[[^]]*StringEndsWith\(url", plan("extract_groups")
    )


@pytest.mark.parametrize(
    "name", ["web_list_rows", "web_nav_links", "validate_site_urls"]
)
def test_row_level_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", ["listing_requests", "flag_login_redirects"])
def test_html_column_is_pruned_when_unused(plan, name):
    assert "html" not in plan(name)


def test_discarded_captures_are_filtered_out_before_any_exchange(
    spark, data_root, many_tasks
):
    captures = read_table(spark, str(data_root / "sf0.001"), "captures")
    ids = materialize(captures.select("page_id").filter("page_id % 2 = 0"))
    plan_text = executed_plan(filter_captures_by_id(captures, ids))
    scan_stage = plan_text[: re.search(r"FileScan[^\n]*html", plan_text).start()].split(
        "Exchange"
    )[-1]
    assert re.search(r"BroadcastHashJoin .*LeftSemi", scan_stage)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert new_temp_path(spark, "example").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
