"""Extract groups from listing pages and build their detail page requests.

``extra_cols`` lists additional input columns that a step passes through to its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.functions.urls import detail_url
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import MISSING_PAGE

# The cells of a grid row that follow its checkbox, from left to right.
GROUP_FIELDS = ("group_name", "group_description", "ad_group", "last_synchronized")
MIN_CELLS = 1 + len(GROUP_FIELDS)


def attach_pages(
    requests: DataFrame, pages: DataFrame, on: Sequence[str] = ("url",)
) -> DataFrame:
    """Left-join requests to their pages. Unmatched requests get the status ``missing_page``."""
    return requests.join(pages, list(on), "left").fillna({"status": MISSING_PAGE})


def grid_rows(listings: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ready listings into one ``site_url, row_pos, row_key, cells`` row per grid row."""
    exploded = listings.select("*", F.posexplode("grid_rows").alias("row_pos", "row"))
    return exploded.select(*extra_cols, "site_url", "row_pos", "row.*")


def _rejection_reason(min_cells: int) -> Column:
    """Return the reason a grid row is not a valid group, or null if it is valid."""
    return (
        F.when(F.size("cells") < min_cells, "too_few_cells")
        .when(F.isnull("row_key"), "missing_rowid")
        .when(F.col("row_key") == "", "empty_rowid")
    )


def filter_grid_rows(rows: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """Keep grid rows with enough cells and a non-empty id. Whitespace-only ids are valid."""
    return rows.filter(_rejection_reason(min_cells).isNull())


def rejected_grid_rows(rows: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """Return the rows that :func:`filter_grid_rows` drops, with their rejection reason."""
    return rows.select(
        "site_url",
        "row_pos",
        "row_key",
        F.size("cells").alias("cell_count"),
        F.get("cells", 1).alias("group_name"),
        _rejection_reason(min_cells).alias("reason"),
    ).dropna(subset="reason")


def extract_groups(rows: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Extract one group per valid grid row. Fields remain strings, and duplicates are kept."""
    return filter_grid_rows(rows).select(
        *extra_cols,
        "site_url",
        F.col("row_key").alias("group_uid"),
        *(
            F.get("cells", i).alias(name)
            for i, name in enumerate(GROUP_FIELDS, start=1)
        ),
        F.col("row_pos").alias("group_pos"),
    )


def detail_requests(
    groups: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add a ``url`` column with each group's detail page URL."""
    return groups.withColumn("url", detail_url("site_url", "group_uid", layout))
