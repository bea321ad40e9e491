"""The archive of past exports: runs, and the three sheets saved by each run."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from siteroster.folders import Folder
from siteroster.functions.text import is_non_empty, or_empty
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import first_per_key, last_per_key, with_position
from siteroster.sources.tables import SCHEMAS, table_path
from siteroster.workspace import materialize

TABLES = ("export_runs", "export_groups", "export_users", "export_categories")
COMMIT_PREFIX = "filing-"

RUN_KEY = ("run_id", "site_url")
RUN_ORDER = ("saved_at", "run_id")

# Group and category ids are scoped to a site; user ids are global.
GROUP_KEY = ("site_url", "group_uid")
USER_KEY = ("site_url", "user_uid")
MEMBERSHIP_KEY = (*GROUP_KEY, "user_uid")
GRANT_KEY = (*GROUP_KEY, "category_uid")

# Built-in groups and categories have the same ids on every site, starting with these prefixes.
BUILTIN_GROUP_PREFIX = "b0000000-"
BUILTIN_CATEGORY_PREFIX = "c0000000-"


def get_commits_folder(
    spark: SparkSession, data_dir: str, commits_dir: str | None = None
) -> Folder:
    """Return the folder runs are committed to: ``commits_dir``, or ``filings`` in ``data_dir``."""
    return Folder(spark, commits_dir or f"{data_dir}/filings")


@dataclass(frozen=True)
class Archive:
    """A selection of export runs and their sheet rows.

    The ``all_`` fields hold every stored row, including orphaned rows from interrupted exports.
    """

    runs: DataFrame
    all_groups: DataFrame
    all_users: DataFrame
    all_categories: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, commits_dir: str | None = None
    ) -> Self:
        """Read all completed runs, from the data folder's tables and from later commits.

        Each commit is itself a data folder, stored by default under ``filings`` in ``data_dir``.
        """
        commits = get_commits_folder(spark, data_dir, commits_dir)
        source_dirs = (
            [f"{commits.path}/{COMMIT_PREFIX}*"]
            if commits.names(f"{COMMIT_PREFIX}*")
            else []
        )
        if (
            not commits.exists()
            or Folder(spark, table_path(data_dir, TABLES[0])).exists()
        ):
            source_dirs.append(data_dir)
        readers = {name: spark.read.schema(SCHEMAS[name]) for name in TABLES}
        return cls(
            *(
                readers[n].parquet(*(table_path(path, n) for path in source_dirs))
                for n in TABLES
            )
        )

    def only(self, runs: DataFrame) -> Self:
        """Return a copy of the archive with ``runs`` as the selected runs."""
        return replace(self, runs=runs)

    def current(self) -> Self:
        """Select the latest run for each site."""
        return self.only(last_per_key(self.runs, ["site_url"], RUN_ORDER))

    def earliest(self) -> Self:
        """Select the earliest run for each site."""
        return self.only(first_per_key(self.runs, ["site_url"], RUN_ORDER))

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The selected runs and all sheet rows, keyed by table name."""
        dfs = (self.runs, self.all_groups, self.all_users, self.all_categories)
        return dict(zip(TABLES, dfs, strict=True))

    @property
    def groups(self) -> DataFrame:
        """The Groups rows of the selected runs."""
        return self._of_runs(self.all_groups)

    @property
    def users(self) -> DataFrame:
        """The Users rows of the selected runs."""
        return self._of_runs(self.all_users)

    @property
    def categories(self) -> DataFrame:
        """The Categories rows of the selected runs."""
        return self._of_runs(self.all_categories)

    @property
    def sheets(self) -> dict[str, DataFrame]:
        """The rows of the selected runs, keyed by sheet name."""
        return {
            "Users": self.users,
            "Groups": self.groups,
            "Categories": self.categories,
        }

    @property
    def memberships(self) -> DataFrame:
        """Distinct ``site_url, group_uid, user_uid`` rows, excluding blank user ids."""
        return (
            self.users.filter(is_non_empty("user_uid"))
            .select(*MEMBERSHIP_KEY)
            .distinct()
        )

    @property
    def grants(self) -> DataFrame:
        """Distinct ``site_url, group_uid, category_uid`` rows, excluding blank category ids."""
        return (
            self.categories.filter(is_non_empty("category_uid"))
            .select(*GRANT_KEY)
            .distinct()
        )

    def listed_groups(self, *fields: str) -> DataFrame:
        """Return ``fields`` from each group's first row, with nulls replaced by empty strings.

        Requires one selected run per site.
        """
        filled_columns = [or_empty(name).alias(name) for name in fields]
        rows = self.groups.select(*GROUP_KEY, *filled_columns, "row_no")
        return first_per_key(rows, GROUP_KEY, ["row_no"]).drop("row_no")

    def numbered_runs(self) -> DataFrame:
        """Return ``run_id, site_url, saved_at, run_no``, numbering each site's runs from 0.

        The result is materialized eagerly.
        """
        runs = self.runs.select(*RUN_KEY, "saved_at")
        return materialize(with_position(runs, "run_no", ["site_url"], RUN_ORDER))

    def _of_runs(self, sheet: DataFrame) -> DataFrame:
        selected_rows = skew_join(
            sheet, self.runs.select(*RUN_KEY), RUN_KEY, "left_semi"
        )
        return selected_rows.select(sheet.columns)
