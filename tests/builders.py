"""Builders for small test pages and tables. All names, URLs and pages are synthetic."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteroster.layout import (
    CATEGORIES_CONTAINER_ID,
    DETAIL_PATH,
    GRID_ROW_ID,
    LISTING_PATH,
    USERS_CONTAINER_ID,
)
from siteroster.sources.archive import Archive
from siteroster.sources.tables import SCHEMAS, table_path

SITE = "https://acme.sharepoint.example/sites/pmo/"
OTHER_SITE = "https://acme.sharepoint.example/sites/lab/"
LOGIN_URL = "https://login.signon.example/?next=1"
START_TIME = datetime(2025, 3, 8, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def grid_row(uid: str, name: str = "Name", *extra_cells: str) -> str:
    texts = (name, *(extra_cells or ("About", "", "")))
    cells = "".join(
        f"<td>{cell}</td>" for cell in ('<input type="checkbox">', *map(escape, texts))
    )
    return f'<tr id="{GRID_ROW_ID}" rowid="{escape(uid)}">{cells}</tr>'


def listing_page(*rows: str) -> str:
    return f"<html><body><table>{''.join(rows)}</table></body></html>"


def options(entries: Iterable[str | tuple[str, str]]) -> str:
    """Build a ``<select>`` from (value, label) pairs, or from values labelled in uppercase."""
    pairs = (
        (entry, entry.upper()) if isinstance(entry, str) else entry for entry in entries
    )
    items = (
        f'<option value="{escape(value)}">{escape(label)}</option>'
        for value, label in pairs
    )
    return f"<select>{''.join(items)}</select>"


def detail_page(users: Iterable = (), categories: Iterable = ()) -> str:
    return (
        f"<table><tr><td>{options(['merely-offered'])}</td>"
        f'<td id="{USERS_CONTAINER_ID}">{options(users)}</td>'
        f'<td id="{CATEGORIES_CONTAINER_ID}">{options(categories)}</td></tr></table>'
    )


def move_users_id_to_div(page: str) -> str:
    """Return the detail page with the users container's id moved from its cell to a div."""
    return page.replace(
        f'<td id="{USERS_CONTAINER_ID}"', f'<td><div id="{USERS_CONTAINER_ID}"'
    )


def capture(
    page_id: int,
    url: str,
    html: str | None,
    minute: float | None = 0,
    final_url: str | None = None,
) -> tuple:
    return (
        page_id,
        url,
        html,
        final_url,
        None if minute is None else at(minute),
        START_TIME,
    )


def listing(
    page_id: int, uids: Iterable[str], minute: float | None = 0, site: str = SITE
) -> tuple:
    page = listing_page(*(grid_row(uid, uid.upper()) for uid in uids))
    return capture(page_id, site + LISTING_PATH, page, minute)


def detail(
    page_id: int,
    uid: str,
    users: Iterable = (),
    categories: Iterable = (),
    minute: float | None = 0,
    site: str = SITE,
) -> tuple:
    return capture(
        page_id, site + DETAIL_PATH + uid, detail_page(users, categories), minute
    )


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is a stored table's name or a DDL string."""
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def site_list(spark: SparkSession, *urls: str | None) -> DataFrame:
    return frame(spark, "sites", enumerate(urls))


def write_data_folder(path: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables to a data folder and return its path. Omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), table_path(str(path), name)
        )
    return str(path)


def build_export(
    run_id: int,
    members: Mapping[str, Iterable[str | None]],
    grants: Mapping[str, Iterable[str | None]] | None = None,
    site: str = SITE,
    day: int = 0,
    listed: Iterable[tuple] | None = None,
) -> dict[str, list[tuple]]:
    """Build the rows of one export run, keyed by table name.

    Names are the uppercased ids. Pass ``listed`` to override the ``export_groups`` rows.
    """

    def with_name(uid: str | None) -> tuple:
        return uid, uid and uid.upper()

    sheets = {
        "export_groups": listed
        or [(*with_name(group), "", "", "") for group in members],
        "export_users": [
            (*with_name(g), *with_name(user)) for g in members for user in members[g]
        ],
        "export_categories": [
            (*with_name(c), *with_name(g)) for g in grants or {} for c in grants[g]
        ],
    }
    return {"export_runs": [(run_id, site, "out", at(1440 * day))]} | {
        name: [(run_id, row_no, site, *row) for row_no, row in enumerate(rows)]
        for name, rows in sheets.items()
    }


def merge_tables(*parts: Mapping[str, Iterable[tuple]]) -> dict[str, list[tuple]]:
    """Concatenate the rows of several sets of tables by table name."""
    return {
        name: [row for part in parts for row in part.get(name, ())] for name in SCHEMAS
    }


def memberships(
    spark: SparkSession, groups: Mapping[str, Iterable], site: str = SITE
) -> DataFrame:
    rows = [
        (site, group, str(user)) for group, users in groups.items() for user in users
    ]
    return frame(spark, "site_url string, group_uid string, user_uid string", rows)


def archive(
    spark: SparkSession,
    runs: Sequence[Mapping[str, Iterable[str]]],
    grants: Mapping[str, Iterable[str]] | None = None,
) -> Archive:
    """Build an archive of one site's daily runs.

    Each run maps groups to their members. All runs share the same grants.
    """

    def build_sheet(
        name: str, build_rows: Callable[[Mapping], list[tuple]]
    ) -> DataFrame:
        rows = [
            (run_id, row_no, SITE, *row)
            for run_id, groups in enumerate(runs)
            for row_no, row in enumerate(build_rows(groups))
        ]
        return frame(spark, name, rows)

    grant_rows = [
        (uid, uid, group, group) for group in grants or {} for uid in grants[group]
    ]
    return Archive(
        frame(
            spark,
            "export_runs",
            [(n, SITE, "out", at(1440 * n)) for n in range(len(runs))],
        ),
        build_sheet(
            "export_groups", lambda groups: [(uid, uid, "", "", "") for uid in groups]
        ),
        build_sheet(
            "export_users",
            lambda groups: [(g, g, u, u) for g in groups for u in groups[g]],
        ),
        build_sheet("export_categories", lambda _: grant_rows),
    )
