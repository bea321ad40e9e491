"""Incremental maintenance of a persisted Users table."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.urls import LISTING, detail_url, listing_url, parse_page_url
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import CAPTURE_ORDER
from siteroster.operators.groups import detail_requests, extract_groups, grid_rows
from siteroster.operators.links import group_users
from siteroster.operators.sites import listing_requests
from siteroster.plans.extraction import get_latest_admin_pages
from siteroster.scaling.joins import skew_join
from siteroster.sinks.clustering import BUCKET_BYTES, Clustering, Spans
from siteroster.sinks.keyed_table import KeyedTable, UniqueKeyTable
from siteroster.sources.archive import GROUP_KEY
from siteroster.workspace import materialize, new_temp_path, stage

_PAGES_SCHEMA = (
    "url string, fetched_at timestamp, page_id bigint, "
    "grid_rows array<struct<row_key string, cells array<string>>>, "
    "users array<struct<item_value string, item_label string>>"
)
_USERS_SCHEMA = (
    "site_url string, group_uid string, group_name string, user_uid string, user_name string, "
    "group_pos int, item_pos int"
)


def cluster_by_site_and_url(
    layout: SiteLayout, bucket_bytes: int = BUCKET_BYTES
) -> Clustering:
    """Return a clustering that co-locates a site's admin pages; other URLs each form a cluster."""
    cluster_key = F.coalesce(parse_page_url(layout)["site_url"], "url")
    return Clustering(cluster_key, F.col("url"), bucket_bytes)


class IncrementalUsers:
    """The Users relation over all captures applied so far, regardless of arrival order.

    A state table stores the parsed content of each URL's latest capture. Each batch's HTML is
    therefore parsed only once, and an early detail page is retained until its listing arrives.

    Pages, users and the site list are all clustered by site and page URL, in buckets of up to about
    ``bucket_bytes``. Regardless of table size, a new detail page requires a lookup of only that
    page and its listing, and a new listing requires a lookup of only its site.
    """

    def __init__(
        self,
        folder: Folder,
        sites: DataFrame,
        layout: SiteLayout = DEFAULT_LAYOUT,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self._sites, self._layout = sites, layout
        self._by_page = cluster_by_site_and_url(layout, bucket_bytes)
        group_page_url = detail_url("site_url", "group_uid", layout)
        users_clustering = Clustering(F.col("site_url"), group_page_url, bucket_bytes)
        self._pages = UniqueKeyTable(
            folder / "pages", _PAGES_SCHEMA, ["url"], clustering=self._by_page
        )
        self._users = KeyedTable(
            folder / "users", _USERS_SCHEMA, GROUP_KEY, clustering=users_clustering
        )

    @property
    def batches(self) -> list[str]:
        """The IDs of the fully applied batches."""
        return self._users.batches

    def read(self, history: bool = False) -> DataFrame:
        """Read the current Users table, or its ``history`` (:meth:`KeyedTable.read_history`)."""
        return self._users.read_history() if history else self._users.read()

    def apply(self, batch_id: str, captures: DataFrame) -> None:
        """Apply a batch of captures, rewriting only the groups whose pages it updates.

        Idempotent: an already applied batch is a no-op, and an interrupted batch is resumed.
        """
        if self._users.has(batch_id):
            return
        parsed = get_latest_admin_pages(captures, ["users"], self._layout)
        self._pages.upsert_newer(batch_id, parsed, CAPTURE_ORDER)

        url_parts = parse_page_url(self._layout)
        upserted_urls = self._pages.written_by(batch_id).select("url")
        derived_cols = {
            "site_url": url_parts["site_url"],
            "relisted": url_parts["kind"] == LISTING,
        }
        updated_pages = materialize(upserted_urls.withColumns(derived_cols))
        lookup_urls = F.explode(F.array("url", listing_url("site_url", self._layout)))
        spans = self._pages.locate(
            updated_pages.withColumn("url", lookup_urls), whole=F.col("relisted")
        )
        groups = stage(self._affected_groups(updated_pages, spans))
        details = self._pages.read(spans).select("url", "users")
        relisted_sites = updated_pages.filter("relisted").select("site_url")
        # Stored users are needed only for sites with a new listing, whose spans cover the full site.
        stored_users = self._users.read(spans.whole_clusters())
        stale_users = skew_join(stored_users, relisted_sites, ["site_url"], "left_semi")
        self._users.apply(
            batch_id,
            rows=group_users(groups.join(details, "url")),
            remove=stale_users.select(*GROUP_KEY)
            .distinct()
            .union(groups.select(*GROUP_KEY)),
        )

    @cached_property
    def _requests(self) -> KeyedTable:
        """The listing request of each valid site, persisted once to avoid a full scan per batch."""
        spark = self._sites.sparkSession
        folder = Folder(spark, new_temp_path(spark, "sites"))
        table = KeyedTable(
            folder, "site_url string, url string", ["url"], clustering=self._by_page
        )
        table.apply("all", listing_requests(self._sites, self._layout))
        return table

    def _affected_groups(self, updated_pages: DataFrame, spans: Spans) -> DataFrame:
        """Return the listed groups whose listing page or detail page was updated."""
        updated_sites = updated_pages.groupBy("site_url").agg(
            F.bool_or("relisted").alias("relisted")
        )
        sites = self._requests.read(spans).join(updated_sites, "site_url")
        stored_listings = self._pages.read(spans).filter(
            F.col("url").endswith(self._layout.listing_path)
        )
        listings = sites.join(
            stored_listings.select("url", "grid_rows").dropna(), "url"
        )
        groups = extract_groups(grid_rows(listings, ["relisted"]), ["relisted"])
        return (
            detail_requests(groups, self._layout)
            .join(
                updated_pages.select("url", F.lit(True).alias("refetched")),
                "url",
                "left",
            )
            .filter("relisted or refetched")
            .select(*GROUP_KEY, "group_name", "group_pos", "url")
        )


def compute_site_sizes(history: DataFrame, num_batches: int) -> DataFrame:
    """Return ``batch_no, site_url, user_rows, group_count, user_count`` as of each batch.

    The counts are running totals over a Users table's ``history``, so a row is processed only when
    it is inserted or deleted, not for every batch in between. Each window partition has at most
    ``num_batches`` rows.
    """
    changes = (
        history.selectExpr("*", "stack(2, since, 1, until, -1) as (batch_no, added)")
        .filter("batch_no is not null")
        .selectExpr(
            "*", "stack(2, true, group_uid, false, user_uid) as (is_group, uid)"
        )
        .groupBy("site_url", "is_group", "uid", "batch_no")
        .agg(F.sum("added").alias("added"))
        .filter("added != 0 and (is_group or uid != '')")
    )
    uid_window = Window.partitionBy("site_url", "is_group", "uid").orderBy("batch_no")
    site_deltas = (
        changes.withColumn("held", F.sum("added").over(uid_window))
        .withColumn("new_ids", F.expr("int(held > 0) - int(held - added > 0)"))
        .groupBy("site_url", "batch_no")
        .agg(
            F.expr("sum(if(is_group, added, 0))").alias("user_rows"),
            F.expr("sum(if(is_group, new_ids, 0))").alias("group_count"),
            F.expr("sum(if(is_group, 0, new_ids))").alias("user_count"),
        )
    )
    site_window = Window.partitionBy("site_url").orderBy("batch_no")
    totals = {name: F.sum(name).over(site_window) for name in site_deltas.columns[2:]}
    batch_range = F.sequence("batch_no", F.col("next_change") - 1)
    return (
        site_deltas.withColumns(
            totals
            | {"next_change": F.lead("batch_no", 1, num_batches).over(site_window)}
        )
        .filter("user_rows > 0")
        .select(F.explode(batch_range).alias("batch_no"), "site_url", *totals)
    )
