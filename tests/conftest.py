"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from siteroster import build_session
from siteroster.folders import Folder
from tests.builders import merge_tables, write_data_folder
from tests.support import MANY_TASKS_CONF, run_query, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with cross joins disabled and a non-UTC zone to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            # Tests sum stage metrics, and a full status store evicts even the newest skipped stage.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder that contains one data folder per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Return a temporary folder path that does not exist yet."""
    return Folder(spark, str(tmp_path / "work"))


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    with settings(spark, MANY_TASKS_CONF):
        yield


@pytest.fixture
def ask(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs a named query on a data folder with only the given rows."""

    def run(name: str, *parts: Mapping, **tables: list[tuple]) -> DataFrame:
        return run_query(
            spark,
            name,
            write_data_folder(tmp_path / name, **merge_tables(*parts, tables)),
        )

    return run
