"""Test streaming jobs with late and duplicate data, restarts and failures."""

import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from siteroster.sources.rows import fetch_rows, row_address
from siteroster.workspace import stage
from tests.builders import at
from tests.support import assert_same_rows


def test_fetch_rows_returns_exact_rows_above_broadcast_limit(spark, many_tasks):
    staged_df = stage(spark.range(0, 300, numPartitions=3).selectExpr("id % 100 as n"))
    addresses_df = stage(
        staged_df.select("n", *row_address()).filter("n < 7").dropDuplicates(["n"])
    )
    assert_same_rows(
        fetch_rows(addresses_df, "n bigint", max_broadcast_rows=2), zip(range(7))
    )
