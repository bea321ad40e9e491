"""Extract security groups, their users and their categories from captured admin pages."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from siteroster import catalog
from siteroster.audit.retention import mask_departed_accounts
from siteroster.audit.worklists import write_worklists
from siteroster.folders import Folder
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.plans import intake, jobs
from siteroster.plans.archiving import archive_extraction
from siteroster.session import build_session
from siteroster.sinks.datasets import FORMATS
from siteroster.sinks.snapshots import BASE_NAME, Snapshot, write_snapshot
from siteroster.sources.archive import Archive
from siteroster.sources.pool import CaptureSources
from siteroster.sources.tables import read_sites, read_table
from siteroster.streaming.base import read_capture_stream
from siteroster.streaming.extraction import (
    GroupUsers,
    LatestCaptures,
    MemberObservations,
)
from siteroster.streaming.monitoring import (
    CaptureHealth,
    CrawlSessions,
    DetailFollowups,
)

STREAMS = {
    "latest-captures": LatestCaptures,
    "group-users": GroupUsers,
    "member-sightings": MemberObservations,
    "capture-health": CaptureHealth,
    "crawl-sessions": CrawlSessions,
    "detail-followups": DetailFollowups,
}

_SITES_HELP = "the site list: Parquet, or a .txt file with one address per line"
_DATA_HELP = "the folder with the Parquet tables"
_CAPTURES_HELP = "a Parquet table of captures"
_FEED_HELP = "JSON Lines of captures"
_FILES_HELP = "a flat folder of HTML files"
_MANIFEST_HELP = "the Parquet manifest of that folder"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the path of any snapshot it wrote, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        snapshot = args.run(args)
    except (ValueError, jobs.ListingUnavailable) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    if snapshot:
        print(snapshot.folder.path)
    return 0


def _layout(args: argparse.Namespace) -> SiteLayout:
    return SiteLayout(args.domain, args.login_host)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_sources(args: argparse.Namespace) -> CaptureSources:
    return CaptureSources(args.captures, args.feed, args.files, args.manifest)


def _extract(args: argparse.Namespace) -> Snapshot:
    """Write Users, Groups, Categories and errors for all sites."""
    sources = _build_sources(args)
    output = jobs.OutputConfig(args.output, args.name, args.format, args.run_id)
    return jobs.extract_memberships(
        build_session(), args.sites, sources, output, _layout(args)
    )


def _archive(args: argparse.Namespace) -> None:
    """Extract all sites and append the result to the export archive."""
    sources = _build_sources(args)
    now = datetime.now(UTC)
    layout = _layout(args)
    archive_extraction(
        build_session(), args.sites, sources, args.data, now, layout, args.run_id
    )


def _sheets(args: argparse.Namespace) -> Snapshot:
    """Write three CSV sheets and a failure report for one site or for each site in a list."""
    job = jobs.export_site_sheets if args.sites else jobs.extract_one_site
    site_arg = args.sites or args.site
    return job(
        build_session(),
        site_arg,
        _build_sources(args),
        args.output,
        args.name,
        _layout(args),
    )


def _load_feed(args: argparse.Namespace) -> Snapshot:
    """Load JSON Lines into a captures table, quarantining invalid records."""
    return intake.load_feed(build_session(), args.feed, args.output, args.name)


def _load_files(args: argparse.Namespace) -> Snapshot:
    """Load HTML files into a captures table, quarantining invalid records."""
    return intake.load_files(
        build_session(), args.files, args.manifest, args.output, args.name
    )


def _worklists(args: argparse.Namespace) -> Snapshot:
    """Write a CSV worklist of the memberships due for review on each site."""
    spark = build_session()
    reviews = read_table(spark, args.data, "membership_reviews")
    archive = Archive.read(spark, args.data)
    return write_worklists(archive, reviews, args.cutoff, args.output, args.name)


def _mask(args: argparse.Namespace) -> Snapshot:
    """Write the Users sheets and reviews with the names and IDs of long-departed accounts masked."""
    spark = build_session()
    secret = args.secret_file.read_text("utf-8").rstrip("\r\n")
    reviews = read_table(spark, args.data, "membership_reviews")
    archive = Archive.read(spark, args.data)
    return mask_departed_accounts(
        archive, reviews, args.cutoff, secret, args.output, args.name
    )


def _stream(args: argparse.Namespace) -> None:
    """Update a table incrementally as Parquet capture files arrive."""
    spark = build_session()
    job_cls = STREAMS[args.job]
    if (job_cls is GroupUsers) != bool(args.sites):
        raise ValueError("--sites is needed for group-users, and only for that")
    inputs = [read_sites(spark, args.sites)] if args.sites else []
    job = job_cls(Folder(spark, args.state), *inputs, _layout(args))
    captures = read_capture_stream(spark, args.inbox, args.max_batch_bytes)
    job.start(captures, args.every).awaitTermination()
    job.read().show(truncate=60)


def _query(args: argparse.Namespace) -> Snapshot | None:
    """Run a named query over a data folder and write its result or show the first rows."""
    spark = build_session()
    query = catalog.queries()[args.query]
    query_kwargs = (
        {"layout": _layout(args)}
        if "layout" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.data, **query_kwargs)
    if args.output:
        return write_snapshot({args.query: result}, Folder(spark, args.output))
    result.show(truncate=60)
    return None


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in catalog.queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    host_opts = argparse.ArgumentParser(add_help=False)
    host_opts.add_argument(
        "--domain", default=DEFAULT_LAYOUT.domain, help="the domain of all sites"
    )
    host_opts.add_argument(
        "--login-host", default=DEFAULT_LAYOUT.login_host, help="the sign-in host"
    )
    source_opts = argparse.ArgumentParser(add_help=False)
    source_opts.add_argument("--captures", help=_CAPTURES_HELP)
    source_opts.add_argument("--feed", help=_FEED_HELP)
    source_opts.add_argument("--files", help=_FILES_HELP)
    source_opts.add_argument("--manifest", help=_MANIFEST_HELP)
    input_opts = argparse.ArgumentParser(add_help=False, parents=[source_opts])
    input_opts.add_argument("--sites", required=True, help=_SITES_HELP)
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", required=True, help="the folder that holds the snapshots"
    )
    output_opts.add_argument(
        "--name", default=BASE_NAME, help="the snapshot's name, if it is free"
    )
    audit_opts = argparse.ArgumentParser(add_help=False)
    audit_opts.add_argument("--data", required=True, help=_DATA_HELP)
    audit_opts.add_argument(
        "--cutoff",
        required=True,
        type=_parse_timestamp,
        help="such as 2024-12-01, in UTC",
    )

    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    extract = add_command("extract", _extract, input_opts, output_opts, host_opts)
    extract.add_argument("--format", choices=FORMATS, default="parquet")
    extract.add_argument(
        "--run-id", help="start again with the same id to finish a stopped run"
    )

    archive = add_command("archive", _archive, input_opts, host_opts)
    archive.add_argument("--data", required=True, help=_DATA_HELP)
    archive.add_argument(
        "--run-id", help="a run with an id that was filed before adds nothing"
    )

    sheets = add_command("sheets", _sheets, source_opts, output_opts, host_opts)
    site_opts = sheets.add_mutually_exclusive_group(required=True)
    site_opts.add_argument("--site", help="one site address")
    site_opts.add_argument("--sites", help=_SITES_HELP)

    add_command("load-feed", _load_feed, output_opts).add_argument(
        "feed", help=_FEED_HELP
    )
    load_files = add_command("load-files", _load_files, output_opts)
    load_files.add_argument("files", help=_FILES_HELP)
    load_files.add_argument("manifest", help=_MANIFEST_HELP)

    add_command("worklists", _worklists, audit_opts, output_opts)
    mask = add_command("mask", _mask, audit_opts, output_opts)
    mask.add_argument(
        "--secret-file", required=True, type=Path, help="keys the pseudonyms"
    )

    stream = add_command("stream", _stream, host_opts)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument(
        "--state", required=True, help="the folder for the table and its progress"
    )
    stream.add_argument("--sites", help=_SITES_HELP)
    stream.add_argument(
        "--every", help="such as '1 minute'; by default, stop once caught up"
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="split a backlog into batches this big"
    )

    query = add_command("query", _query, host_opts)
    query.add_argument("query", choices=catalog.queries(), metavar="NAME")
    query.add_argument("--data", required=True, help=_DATA_HELP)
    query.add_argument("--output", help="the folder that holds the snapshots")
    add_command("list", _list)
    return parser
