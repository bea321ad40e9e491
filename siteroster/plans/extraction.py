"""The extraction plan, which derives four relations from sites and captures.

    sites ── listing requests ──┐
                                ├─ groups ── detail requests ──┐
    captures ── latest pages ───┴──────────────────────────────┴─ users, categories, errors

Both joins use the page URL as the join key. It is unique among the latest pages, so large sites do
not cause partition skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.functions.urls import DETAIL, LISTING
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import LINK_COLUMNS, latest_pages, filter_by_kind
from siteroster.operators.errors import extraction_errors
from siteroster.operators.groups import (
    attach_pages,
    detail_requests,
    extract_groups,
    grid_rows,
)
from siteroster.operators.links import group_categories, group_users
from siteroster.operators.sites import (
    listing_requests,
    filter_to_sites,
    validate_site_urls,
)
from siteroster.workspace import materialize


@dataclass(frozen=True)
class Extraction:
    """The relations extracted for a list of sites, along with their intermediate DataFrames."""

    entries: DataFrame
    """The validated site list."""
    listings: DataFrame
    """One row per valid site, with the status and content of its listing page."""
    groups: DataFrame
    """The Groups relation."""
    details: DataFrame
    """One row per group, with the status and content of its detail page."""

    @classmethod
    def lazy(
        cls,
        sites: DataFrame,
        captures: DataFrame,
        link_cols: Sequence[str] = LINK_COLUMNS,
        layout: SiteLayout = DEFAULT_LAYOUT,
    ) -> Self:
        """Build a lazily evaluated plan. Prefer this when only one relation is needed.

        Each relation reads only the page kinds it depends on. ``link_cols`` selects which lists
        (users, categories) to parse from detail pages.
        """
        listing_captures = filter_by_kind(captures, LISTING, layout=layout)
        detail_captures = filter_by_kind(captures, DETAIL, layout=layout)
        listing_pages = latest_pages(listing_captures, ["grid_rows"], layout)
        return cls._join(
            sites,
            listing_pages,
            latest_pages(detail_captures, link_cols, layout),
            layout,
        )

    @classmethod
    def run(
        cls,
        sites: DataFrame,
        captures: DataFrame,
        link_cols: Sequence[str] = LINK_COLUMNS,
        layout: SiteLayout = DEFAULT_LAYOUT,
    ) -> Self:
        """Eagerly parse the sites' captures once. Prefer this when several relations are needed."""
        pages = get_latest_admin_pages(
            filter_to_sites(captures, sites, layout), link_cols, layout
        )
        return cls.of_pages(sites, materialize(pages), layout)

    @classmethod
    def of_pages(
        cls, sites: DataFrame, pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
    ) -> Self:
        """Build a plan from a materialized result of :func:`get_latest_admin_pages`."""
        listing_pages = filter_by_kind(pages, LISTING, layout=layout).drop(
            *LINK_COLUMNS
        )
        detail_pages = filter_by_kind(pages, DETAIL, layout=layout).drop("grid_rows")
        return cls._join(sites, listing_pages, detail_pages, layout)

    @classmethod
    def _join(
        cls,
        sites: DataFrame,
        listing_pages: DataFrame,
        detail_pages: DataFrame,
        layout: SiteLayout,
    ) -> Self:
        listings = attach_pages(listing_requests(sites, layout), listing_pages)
        groups = extract_groups(grid_rows(listings))
        details = attach_pages(detail_requests(groups, layout), detail_pages)
        return cls(validate_site_urls(sites, layout), listings, groups, details)

    def materialized(self) -> Self:
        """Return a copy with the joins materialized, so the relations do not recompute them."""
        details = materialize(self.details)
        return replace(
            self, details=details, groups=details.select(self.groups.columns)
        )

    @property
    def requests(self) -> DataFrame:
        """The union of ``listings`` and ``details``, distinguished by ``kind``."""
        listings = self.listings.withColumn("kind", F.lit(LISTING))
        details = self.details.withColumn("kind", F.lit(DETAIL))
        return listings.unionByName(details, allowMissingColumns=True)

    @property
    def users(self) -> DataFrame:
        """The Users relation: the members of each group."""
        return group_users(self.details)

    @property
    def categories(self) -> DataFrame:
        """The Categories relation: the categories assigned to each group."""
        return group_categories(self.details)

    @property
    def errors(self) -> DataFrame:
        """The site entries and pages that failed extraction, each with the reason."""
        return extraction_errors(self.entries, self.listings, self.details)


def get_latest_admin_pages(
    captures: DataFrame,
    link_cols: Sequence[str] = LINK_COLUMNS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the latest status and content of every listing and detail page, in a single scan."""
    admin_captures = filter_by_kind(captures, LISTING, DETAIL, layout=layout)
    return latest_pages(admin_captures, ["grid_rows", *link_cols], layout)
