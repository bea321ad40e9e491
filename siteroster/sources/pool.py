"""Normalize captures from Parquet, JSON Lines and raw HTML files into a common schema."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.functions.urls import DETAIL, LISTING, is_page_kind, parse_page_url
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import (
    CONTENT_COLUMNS,
    flag_login_redirects,
    inspect_html,
    latest_captures,
    read_pages,
    with_status,
)
from siteroster.operators.sites import validate_site_urls
from siteroster.scaling.joins import apply_bloom_filter, skew_join
from siteroster.sources.feed import (
    accepted_captures,
    parse_feed,
    read_feed,
    rejected_lines,
)
from siteroster.sources.files import RawFiles, decode_file_text
from siteroster.sources.tables import read_parquet, table_path
from siteroster.workspace import stage

# Formats from lowest to highest priority, used to break ties between captures with the same time.
FORMATS = ("files", "jsonl", "parquet")

# Sorts a URL's pooled captures from oldest to newest. ``origin`` and ``serial`` give a capture's
# position within its source; ids are not comparable across sources.
POOL_ORDER = ("fetched_at", "trust", "origin", "serial")

_METADATA_COLUMNS = ("url", "final_url", "fetched_at")


def scan_pages(
    spark: SparkSession, path: str, format: str = "parquet", manifest: str | None = None
) -> DataFrame:
    """Read one source as ``source, trust, origin, serial, url, final_url, fetched_at, html``.

    The ``files`` format also requires the path of a Parquet ``manifest``. Each distinct manifest
    row becomes a capture, even if its file is missing or cannot be decoded.
    """
    if format == "parquet":
        captures = read_parquet(spark, path, "captures").drop("received_at")
        return _to_pool_schema(captures.withColumnRenamed("page_id", "serial"), format)
    if format == "jsonl":
        return _feed_to_pool_schema(parse_feed(read_feed(spark, path)))
    if format == "files":
        if manifest is None:
            raise ValueError("a folder of files needs a manifest")
        manifest_rows = read_parquet(spark, manifest, "capture_manifest")
        captures = (
            RawFiles.at(spark, path)
            .described(manifest_rows)
            .withColumn("html", decode_file_text())
        )
        return _to_pool_schema(
            captures.drop("file_bytes").withColumnRenamed("file_path", "origin"), format
        )
    raise ValueError(f"unknown format {format!r}; expected one of {', '.join(FORMATS)}")


def _feed_to_pool_schema(parsed: DataFrame) -> DataFrame:
    captures = accepted_captures(parsed).drop("page_id")
    return _to_pool_schema(captures.withColumnRenamed("line_id", "serial"), "jsonl")


def _to_pool_schema(captures: DataFrame, format: str) -> DataFrame:
    position_columns = {"origin": "string", "serial": "bigint"}
    return captures.select(
        F.lit(format).alias("source"),
        F.lit(FORMATS.index(format)).alias("trust"),
        *(
            (
                name
                if name in captures.columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in position_columns.items()
        ),
        *_METADATA_COLUMNS,
        *captures.drop(*position_columns, *_METADATA_COLUMNS).columns,
    )


@dataclass(frozen=True)
class CaptureSources:
    """Input paths for captures. At least one source is required, and several can be combined."""

    captures: str | None = None
    feed: str | None = None
    files: str | None = None
    manifest: str | None = None
    url_prefix: str | None = None
    """Common prefix of the URLs to read, if known. Lets Parquet scans skip all other URLs."""

    def __post_init__(self) -> None:
        if not (self.captures or self.feed or self.files):
            raise ValueError("give at least one source of captures")
        if bool(self.files) != bool(self.manifest):
            raise ValueError("a folder of files and its manifest go together")

    @classmethod
    def of_folder(cls, data_dir: str) -> Self:
        """Return the paths of all three sources in a data folder."""
        names = ("captures", "capture_feed", "capture_files", "capture_manifest")
        return cls(*(table_path(data_dir, name) for name in names))

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read each configured source with :func:`scan_pages` and union the results."""
        paths = {"parquet": self.captures, "jsonl": self.feed, "files": self.files}
        scans = (
            scan_pages(spark, path, format, self.manifest)
            for format, path in paths.items()
            if path
        )
        return reduce(DataFrame.unionByName, scans)


@dataclass(frozen=True)
class CapturePool:
    """Per-job reader for the capture sources. Caches the parsed feed and the folder listing."""

    spark: SparkSession
    sources: CaptureSources
    layout: SiteLayout = DEFAULT_LAYOUT

    def latest_pages(self, sites: DataFrame) -> DataFrame:
        """Return the status and content of each admin page's latest capture for the given sites.

        The latest captures across all sources are selected eagerly, using metadata only. The rest
        are filtered at the scan or never opened, so their HTML is not parsed. No HTML is shuffled.
        """
        latest, pages = stage(self._newest(sites)), []
        if self._tables:
            candidates = apply_bloom_filter(
                reduce(DataFrame.union, self._tables), latest, "capture"
            )
            dedup_columns = ("url", *POOL_ORDER)
            pages.append(
                read_pages(
                    candidates, CONTENT_COLUMNS, self.layout, POOL_ORDER, dedup_columns
                )
            )
        if self.sources.files:
            pages.append(self._file_pages(latest.filter("source = 'files'")))
        # Deduplicate again: redelivered captures and false positives also pass the Bloom filter.
        pooled = reduce(DataFrame.unionByName, pages).drop("login_redirect")
        return latest_captures(pooled, POOL_ORDER)

    def quarantine(self) -> dict[str, Callable[[], DataFrame]]:
        """Return lazy readers for quarantined input: rejected ``lines`` and unlisted ``files``."""
        readers = {}
        if self.sources.feed:
            readers["lines"] = lambda: rejected_lines(self._feed)
        if self.sources.files:
            readers["files"] = lambda: self._files.unlisted(self._manifest)
        return readers

    def _newest(self, sites: DataFrame) -> DataFrame:
        metadata_dfs = [table.drop("html") for table in self._tables]
        if self.sources.files:
            entries = self._manifest.withColumnRenamed("file_path", "origin")
            metadata_dfs.append(self._relevant(_to_pool_schema(entries, "files")))
        site_url = parse_page_url(self.layout)["site_url"]
        captures = reduce(DataFrame.unionByName, metadata_dfs).withColumn(
            "site_url", site_url
        )
        valid_sites = (
            validate_site_urls(sites, self.layout).filter("is_valid").select("site_url")
        )
        site_captures = skew_join(
            captures, valid_sites, ["site_url"], "left_semi"
        ).drop("site_url")
        return latest_captures(site_captures, POOL_ORDER)

    def _file_pages(self, captures: DataFrame) -> DataFrame:
        files = self._files.contents(
            captures.select(F.col("origin").alias("file_path"))
        )
        decoded = files.select(
            F.col("file_path").alias("origin"), decode_file_text().alias("html")
        )
        inspected = captures.join(
            inspect_html(decoded, CONTENT_COLUMNS, self.layout), "origin", "left"
        )
        flagged = flag_login_redirects(inspected, self.layout)
        return with_status(flagged.drop("source", "final_url", "capture"), self.layout)

    def _relevant(self, captures: DataFrame) -> DataFrame:
        capture_key = F.xxhash64("trust", "origin", "serial")
        return captures.filter(self._is_relevant).withColumn("capture", capture_key)

    @property
    def _is_relevant(self) -> Column:
        is_admin_page = is_page_kind(LISTING, self.layout) | is_page_kind(
            DETAIL, self.layout
        )
        prefix = self.sources.url_prefix
        return (
            is_admin_page & F.col("url").startswith(prefix) if prefix else is_admin_page
        )

    @cached_property
    def _tables(self) -> list[DataFrame]:
        """The relevant captures from the sources that store HTML in a column."""
        tables = (
            [scan_pages(self.spark, self.sources.captures)]
            if self.sources.captures
            else []
        )
        tables += [_feed_to_pool_schema(self._feed)] if self.sources.feed else []
        return [self._relevant(table) for table in tables]

    @cached_property
    def _feed(self) -> DataFrame:
        parsed = parse_feed(read_feed(self.spark, self.sources.feed))
        return stage(
            parsed.withColumn("html", F.when(self._is_relevant, F.col("html")))
        )

    @cached_property
    def _files(self) -> RawFiles:
        return RawFiles.at(self.spark, self.sources.files)

    @property
    def _manifest(self) -> DataFrame:
        return read_parquet(self.spark, self.sources.manifest, "capture_manifest")
