"""Snapshots: folders of tables that have a completion marker and never overwrite earlier ones."""

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.sinks.datasets import read_dataset, write_tables

BASE_NAME = "out"

_STARTED_MARKER = "_STARTED"
_COMPLETE = "_COMPLETE"


class IncompleteSnapshot(Exception):
    """Raised when a snapshot is still being written or its job was interrupted."""


def generate_snapshot_names(base_name: str) -> Iterator[str]:
    """Yield candidate names in order: ``out``, ``out_1``, ``out_2`` and so on."""
    yield base_name
    yield from (f"{base_name}_{number}" for number in itertools.count(1))


@dataclass(frozen=True)
class Snapshot:
    """A handle to a single snapshot folder."""

    folder: Folder

    @classmethod
    def claim(
        cls, root: Folder, base_name: str = BASE_NAME, run_id: str | None = None
    ) -> Self:
        """Reserve the first available name under ``root``, or reuse the one ``run_id`` reserved.

        A name is reserved by creating a marker file in its folder, which only one job can do.
        """
        if existing := cls.of_run(root, run_id):
            return existing
        used_names = root.names()
        candidates = (
            root / name
            for name in generate_snapshot_names(base_name)
            if name not in used_names
        )
        return cls(
            next(
                folder
                for folder in candidates
                if folder.create_file(_STARTED_MARKER, run_id or "")
            )
        )

    @classmethod
    def of_run(cls, root: Folder, run_id: str | None) -> Self | None:
        """Return the snapshot started by ``run_id`` under ``root``, if any."""
        folders = (root / name for name in (root.names() if run_id else ()))
        return next(
            (
                cls(folder)
                for folder in folders
                if folder.read_file(_STARTED_MARKER) == run_id
            ),
            None,
        )

    @property
    def is_complete(self) -> bool:
        """Whether all of the snapshot's tables have been written."""
        return (self.folder / _COMPLETE).exists()

    def mark_complete(self) -> None:
        """Write the completion marker that allows reads. This must be the job's last step."""
        self.folder.create_file(_COMPLETE)

    def part(self, name: str) -> Folder:
        """Return a table's folder, raising :class:`IncompleteSnapshot` if not yet complete."""
        if not self.is_complete:
            raise IncompleteSnapshot(self.folder.path)
        return self.folder / name

    def read(self, name: str) -> DataFrame:
        """Read a table, raising :class:`IncompleteSnapshot` if not yet complete."""
        return read_dataset(self.part(name))


def write_snapshot(
    tables: Mapping[str, DataFrame],
    root: Folder,
    base_name: str = BASE_NAME,
    format: str = "parquet",
) -> Snapshot:
    """Write the tables as a new snapshot under the first available name."""
    snapshot = Snapshot.claim(root, base_name)
    write_tables(tables, snapshot.folder, format)
    snapshot.mark_complete()
    return snapshot


def next_snapshot_names(runs: DataFrame, base_name: str = BASE_NAME) -> DataFrame:
    """Return each site's first available snapshot name as ``site_url, next_name, names_taken``.

    The lowest unused number is 0 or follows a used one, so only those candidates are generated.
    """
    name = F.col("snapshot_name")
    suffix = F.substr(name, F.lit(len(base_name) + 2))
    has_numeric_suffix = name.startswith(f"{base_name}_") & suffix.rlike(
        r"\A[1-9][0-9]{0,17}\z"
    )
    number = F.when(name == base_name, 0).when(
        has_numeric_suffix, suffix.try_cast("bigint")
    )
    used_and_candidates_expr = (
        "stack(3, number, 1, number + 1, 0, 0L, 0) as (number, names)"
    )
    first_unused = F.min(F.when(F.col("names") == 0, F.col("number")))
    return (
        runs.select("site_url", "snapshot_name")
        .distinct()
        .withColumn("number", number)
        .selectExpr("site_url", used_and_candidates_expr)
        .groupBy("site_url", "number")
        .agg(F.sum("names").alias("names"))
        .groupBy("site_url")
        .agg(
            F.concat_ws("_", F.lit(base_name), F.nullifzero(first_unused)).alias(
                "next_name"
            ),
            F.sum("names").alias("names_taken"),
        )
    )
