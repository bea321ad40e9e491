"""Streaming extraction jobs that update their tables incrementally as captures arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.urls import DETAIL, parse_page_url
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import (
    CAPTURE_ORDER,
    is_ready,
    latest_captures,
    member_ids,
    filter_by_kind,
    read_pages,
)
from siteroster.plans.incremental import IncrementalUsers, cluster_by_site_and_url
from siteroster.scaling.joins import skew_join
from siteroster.sinks.keyed_table import KeyedTable
from siteroster.sources.archive import GROUP_KEY, MEMBERSHIP_KEY
from siteroster.sources.rows import ROW_ADDRESS_SCHEMA, fetch_rows, row_address
from siteroster.sources.tables import SCHEMAS
from siteroster.streaming.base import AggregatingJob, CaptureJob


class LatestCaptures(CaptureJob):
    """Maintain the latest full capture of each URL, ignoring older captures that arrive late.

    The stream does not read the HTML column. It records each capture's file and row position and
    deduplicates by URL in a small index. The latest rows are then copied from their source files,
    so each is read and written only once.
    """

    def __init__(self, folder: Folder, layout: SiteLayout = DEFAULT_LAYOUT):
        super().__init__(folder, layout)
        index_schema = (
            f"url string, fetched_at timestamp, page_id bigint, {ROW_ADDRESS_SCHEMA}"
        )
        clustering = cluster_by_site_and_url(layout)
        self._index = KeyedTable(
            folder / "index", index_schema, ["url"], clustering=clustering
        )
        self._captures = KeyedTable(folder / "table", SCHEMAS["captures"], ["url"])

    def transform(self, captures: DataFrame) -> DataFrame:
        return captures.select("url", *CAPTURE_ORDER, *row_address())

    def absorb(self, batch_id: str, batch_df: DataFrame) -> None:
        if not self._captures.has(batch_id):
            self._index.upsert_newer(batch_id, latest_captures(batch_df), CAPTURE_ORDER)
            latest_df = fetch_rows(
                self._index.written_by(batch_id), SCHEMAS["captures"]
            )
            self._captures.apply(batch_id, latest_df)

    def read(self) -> DataFrame:
        return self._captures.read_wide()


class GroupUsers(CaptureJob):
    """Maintain the Users relation for a fixed list of sites."""

    def __init__(
        self, folder: Folder, sites: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
    ):
        super().__init__(folder, layout)
        self._users = IncrementalUsers(folder / "table", sites, layout)

    def absorb(self, batch_id: str, batch_df: DataFrame) -> None:
        self._users.apply(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._users.read()


class MemberObservations(AggregatingJob):
    """Track every user observed in each group and whether its latest ready capture lists them.

    Every capture also counts as an observation of the empty user id, a sentinel that tracks the
    group's latest capture. A new capture therefore never has to update the rows of former members.
    """

    schema = (
        "site_url string, group_uid string, user_uid string, first_seen timestamp, "
        "last struct<fetched_at timestamp, page_id bigint>, sightings bigint"
    )
    key = MEMBERSHIP_KEY

    def transform(self, captures: DataFrame) -> DataFrame:
        details = filter_by_kind(captures, DETAIL, layout=self.layout).filter(
            "fetched_at is not null"
        )
        return (
            read_pages(details, ["users"], self.layout)
            .filter(is_ready())
            .select(
                "url", *CAPTURE_ORDER, F.array_append(member_ids(), "").alias("shown")
            )
            .dropDuplicates(["page_id"])
            .withColumns(parse_page_url(self.layout))
            .withColumn("user_uid", F.explode("shown"))
            .groupBy(*self.key)
            .agg(
                F.min("fetched_at").alias("first_seen"),
                F.max(F.struct(*CAPTURE_ORDER)).alias("last"),
                F.count("*").alias("sightings"),
            )
        )

    def read(self) -> DataFrame:
        df = self.table.read()
        groups = df.filter("user_uid = ''").select(
            *GROUP_KEY, F.col("last").alias("group_last")
        )
        return skew_join(df.filter("user_uid != ''"), groups, GROUP_KEY).select(
            *self.key,
            "first_seen",
            F.col("last.fetched_at").alias("last_seen"),
            "sightings",
            (F.col("last") == F.col("group_last")).alias("still_member"),
        )
