"""Test helpers for comparing results, inspecting query plans and simulating job failures."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Lock
from unittest import mock

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from siteroster import catalog
from siteroster.folders import Folder
from siteroster.sources.tables import SCHEMAS, table_path

# Force multiple tasks and shuffle joins, so that small inputs execute like large ones.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .splitlines()[1:]
)

_LOCK = Lock()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_before(pattern: str) -> Iterator[None]:
    """Interrupt a job after it writes a matching folder but before it moves it into place."""
    original_move_to = Folder.move_to

    def move_or_interrupt(source: Folder, target: Folder) -> None:
        if Path(target.path).match(pattern):
            raise InterruptedError(target.path)
        original_move_to(source, target)

    with mock.patch.object(Folder, "move_to", move_or_interrupt):
        yield


@contextmanager
def parquet_paths_read() -> Iterator[list[str]]:
    """Record every path passed to ``DataFrameReader.parquet``."""
    recorded_paths = []
    original_parquet = DataFrameReader.parquet

    def record_and_read(
        reader: DataFrameReader, *paths: str, **options: object
    ) -> DataFrame:
        recorded_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    with mock.patch.object(DataFrameReader, "parquet", record_and_read):
        yield recorded_paths


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of input records its tasks read from files."""
    return sum(stage.inputRecords() for stage in collect_stages(spark, action))


def collect_stages(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    """Run an action and return Spark's metrics for the last attempt of each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_file_mtimes(folder: Folder) -> dict[Path, int]:
    """Return the modification time of every file under a folder, recursively."""
    paths = Path(folder.path).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def run_sql(data_dir: Path | str, query: str, *statements: str) -> pa.Table:
    """Run a DuckDB query on a data folder, materializing each named catalog statement once."""
    with _LOCK:
        connection = _connect_duckdb(str(data_dir))
        for statement in statements:
            for step, step_sql in catalog.statement_steps(statement).items():
                connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {step_sql}")
        return connection.sql(query).to_arrow_table()


def run_query(spark: SparkSession, name: str, data_dir: Path | str) -> DataFrame:
    """Return a catalog query's result, validating its schema if listed in ``RESULT_COLUMNS``."""
    result = catalog.queries()[name](spark, str(data_dir))
    if name in RESULT_COLUMNS:
        assert ", ".join(map(" ".join, result.dtypes)) == RESULT_COLUMNS[name]
    return result


def assert_matches_sql(spark: SparkSession, name: str, data_dir: Path | str) -> int:
    """Assert that a query matches its reference SQL, and return the row count."""
    expected = run_sql(data_dir, f"FROM {name}", name)
    actual = run_query(spark, name, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
    return expected.num_rows


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def to_multiset(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> Counter:
    """Return a multiset of normalized rows. ``columns`` applies only to DataFrame input."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return Counter(map(_normalize_value, result))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both sides have the same rows in any order, showing a few that differ."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
