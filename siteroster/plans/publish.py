"""Three shared tables that hold the latest export of every site."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.sinks.clustering import BUCKET_BYTES, Clustering, Spans
from siteroster.sinks.keyed_table import KeyedTable
from siteroster.sources.archive import RUN_ORDER, Archive
from siteroster.sources.tables import SCHEMAS


class CurrentExports:
    """Each site's latest loaded run and its sheets, regardless of load order."""

    def __init__(self, folder: Folder, bucket_bytes: int = BUCKET_BYTES):
        self._folder = folder
        self._by_site = Clustering(F.col("site_url"), F.col("site_url"), bucket_bytes)
        make_table = partial(KeyedTable, key=["site_url"], clustering=self._by_site)
        self._tables = {
            name: make_table(folder / name, SCHEMAS[f"export_{name}"])
            for name in ("runs", "users", "groups", "categories")
        }

    def read(self, name: str) -> DataFrame:
        """Read the current version of ``runs``, ``users``, ``groups`` or ``categories``."""
        return self._tables[name].read()

    def load(self, batch_id: str, archive: Archive) -> None:
        """Upsert the archive's selected runs, replacing each site whose stored run is older.

        The runs table is written first and determines which sheet rows to replace, so loading is
        idempotent: a retry completes an interrupted batch and otherwise changes nothing.
        """
        self._tables["runs"].upsert_newer(batch_id, archive.current().runs, RUN_ORDER)
        upserted_runs = self._tables["runs"].written_by(batch_id)
        for name, sheet_df in archive.only(upserted_runs).sheets.items():
            self._tables[name.lower()].apply(batch_id, sheet_df, remove=upserted_runs)

    def publish(self, database: str) -> None:
        """Publish the loaded rows to the catalog as ``database.users``, ``database.groups``, etc.

        The tables are plain Parquet, partitioned by ``bucket``, a hash of the site. Only changed
        buckets are written, to a new versioned directory, so running queries are unaffected. A
        table that needs more buckets is rewritten alongside the old one, as ``users_BUCKETS``.
        The unsuffixed name is a view, so the switch is atomic.
        """
        spark = self._folder.spark
        root = self._folder / "published"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {_location(root)}"
        )
        for name, table in self._tables.items():
            view = f"{_quote_identifier(database)}.{name}"
            suffix = f"_{table.buckets}"
            self._refresh(name, view + suffix, root / (name + suffix))
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {view}{suffix}")

    def _refresh(self, name: str, target_table: str, table_dir: Folder) -> None:
        """Sync changed buckets to the catalog's ``target_table``, recording its version last."""
        sql = self._folder.spark.sql
        table = self._tables[name]
        table_dir.create()
        sql(
            f"CREATE TABLE IF NOT EXISTS {target_table} ({SCHEMAS[f'export_{name}']}, bucket int) "
            f"USING parquet PARTITIONED BY (bucket) {_location(table_dir)}"
        )
        old_version = int(
            dict(sql(f"SHOW TBLPROPERTIES {target_table}").collect()).get("version", 0)
        )
        version = table.version
        num_buckets = table.buckets
        if changed := table.changed_buckets(since=old_version):
            version_dir = table_dir / f"{old_version}-{version}"
            pruned_df = table.read(Spans.of_buckets(changed, num_buckets))
            changed_df = pruned_df.filter(
                self._by_site.bucket(num_buckets).isin(changed)
            )
            if not version_dir.exists():
                version_dir.fill(
                    lambda tmp: self._by_site.write(changed_df, tmp.path, num_buckets)
                )
            partitions = {
                f"PARTITION (bucket={n})": version_dir / f"bucket={n}" for n in changed
            }
            for folder in partitions.values():
                folder.create()
            clauses = " ".join(
                f"{spec} {_location(folder)}" for spec, folder in partitions.items()
            )
            sql(f"ALTER TABLE {target_table} ADD IF NOT EXISTS {clauses}")
            for spec, folder in partitions.items():
                sql(f"ALTER TABLE {target_table} {spec} SET {_location(folder)}")
        sql(f"ALTER TABLE {target_table} SET TBLPROPERTIES (version = {version})")


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _location(folder: Folder) -> str:
    escaped = folder.path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
