"""Operators that extract each group's users and categories from its joined detail page.

Rows are not deduplicated, so the output mirrors the source pages. ``carry`` lists additional input
columns to pass through to the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.scaling.ordering import with_position

# Sort columns that reproduce the row order on a site's pages.
SOURCE_ORDER = ("group_pos", "item_pos")


def group_users(details: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode each group's users list into one row per entry."""
    return details.select("*", F.posexplode("users").alias("item_pos", "item")).select(
        "site_url",
        "group_uid",
        "group_name",
        F.col("item.item_value").alias("user_uid"),
        F.col("item.item_label").alias("user_name"),
        *SOURCE_ORDER,
        *carry,
    )


def group_categories(details: DataFrame) -> DataFrame:
    """Explode each group's categories list into one row per entry."""
    return details.select(
        "*", F.posexplode("categories").alias("item_pos", "item")
    ).select(
        "site_url",
        F.col("item.item_value").alias("category_uid"),
        F.col("item.item_label").alias("category_name"),
        "group_uid",
        "group_name",
        *SOURCE_ORDER,
    )


def sort_categories(
    categories: DataFrame, tiebreakers: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Add ``sort_pos``, the row's position within its site.

    Rows are ordered by category name in code point order, then by ``tiebreakers``.
    """
    return with_position(
        categories, "sort_pos", ["site_url"], ["category_name", *tiebreakers]
    )


def source_order(df: DataFrame) -> DataFrame:
    """Add ``source_pos``, numbering each site's groups, users or categories in page order."""
    order_cols = [name for name in SOURCE_ORDER if name in df.columns]
    return with_position(df, "source_pos", ["site_url"], order_cols)
