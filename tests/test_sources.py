"""Test JSON Lines and raw file ingestion. The malformed lines and files are synthetic."""

import json
import re
from contextlib import suppress
from dataclasses import replace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siteroster.operators.captures import content_selectors
from siteroster.operators.html import html_container_items, parse_pages
from siteroster.plans import intake, jobs
from siteroster.sources.feed import parse_feed, read_feed
from siteroster.sources.files import RawFiles
from siteroster.sources.pool import CaptureSources, CapturePool, scan_pages
from siteroster.sources.tables import read_parquet, read_table, table_path
from tests.builders import (
    LOGIN_URL,
    OTHER_SITE,
    SITE,
    START_TIME,
    arrow_table,
    capture,
    detail,
    detail_page,
    frame,
    listing,
    site_list,
    write_data_folder,
)
from tests.support import assert_same_rows, executed_plan, parquet_paths_read, settings

VALID_LINE = '{"page_id": 1, "url": "u"}'


def line(**fields: object) -> str:
    return json.dumps(json.loads(VALID_LINE) | fields)


def with_raw_field(key: str, value: str) -> str:
    return f'{VALID_LINE[:-1]}, "{key}": {value}}}'


def test_parse_feed_requires_one_strict_schema_valid_json_object_per_line(spark):
    nested_arrays = "[" * 200_000 + "]" * 200_000
    nested_objects = '{"a":' * 200_000 + "1" + "}" * 200_000
    valid_lines = [
        *(
            with_raw_field("other", value)
            for value in ("9" * 1100, nested_arrays, nested_objects)
        ),
        with_raw_field("other", f'{nested_arrays}, "html": "[text]"'),
        VALID_LINE,
        f" {VALID_LINE}\r",
        line(page_id=-(2**63)),
        line(url="", html=None, fetched_at=None),
        line(other={"url": 5}, URL=7),
        line(fetched_at="2024-02-29T23:59:59Z"),
    ]
    invalid_lines = [
        with_raw_field("html", nested_arrays),
        with_raw_field("final_url", nested_objects),
        with_raw_field("other", nested_arrays[:-1]),
        f"{VALID_LINE},{with_raw_field('html', nested_arrays)}",
        VALID_LINE.replace("1", "9" * 1100),
        with_raw_field("html", nested_arrays[:150_000]),
        with_raw_field("html", nested_objects) + " x",
        "",
        " ",
        "null",
        "7",
        f"[{VALID_LINE}]",
        VALID_LINE[:-1],
        VALID_LINE + " x",
        VALID_LINE * 2,
        f"{VALID_LINE},{VALID_LINE}",
        VALID_LINE + "]",
        VALID_LINE + ',{"_seal": "1"}]',
        VALID_LINE.replace('"', "'"),
        VALID_LINE.replace("}", ",}"),
        VALID_LINE.replace("1", "01"),
        line(other=float("nan")),
        '{"Page_id": 1, "url": "u"}',
        *(line(page_id=value) for value in (None, "1", 1.0, True, 2**63, [1])),
        line(url=None),
        line(url=5),
        line(html=5),
        line(final_url={}),
        line(html=["x"]),
        *(
            line(fetched_at=value)
            for value in (
                0,
                "",
                "2025-02-29T08:00:00Z",
                "2025-03-01T24:00:00Z",
                "2025-03-01T08:00:60Z",
                "2025-03-01 08:00:00Z",
                "2025-03-01T08:00:00",
                "2025-03-01T08:00:00.5Z",
            )
        ),
    ]
    parsed_df = parse_feed(
        frame(spark, "capture_feed", enumerate(valid_lines + invalid_lines))
    )
    assert_same_rows(
        parsed_df.selectExpr(
            "line_id", "json_text", "accepted", "page_id is null and url is null"
        ),
        [
            (
                line_id,
                text if text in invalid_lines else None,
                text in valid_lines,
                text in invalid_lines,
            )
            for line_id, text in enumerate(valid_lines + invalid_lines)
        ],
    )


def test_json_key_length_does_not_affect_validation(spark):
    long_text = "k" * 100_000
    keys = [
        long_text,
        f'{long_text}\\"\\u00e9🙂',
        "\\n" * 60_000,
        f"{long_text}\\x",
        f"{long_text}\t",
        f"{long_text}\\u12",
    ]
    lines = [with_raw_field(key, "1") for key in keys] + [
        line(
            **{long_text: {long_text: [long_text]}},
            html=f'"{long_text}": \\',
            final_url=long_text,
        ),
        line(html={long_text: 1}),
        line(fetched_at=long_text, **{long_text: 1}),
        f'{{"{long_text}"\t : 0, "page_id": 2, "\\u0075rl": "{long_text}"}}',
        *(
            with_raw_field(long_text, value)
            for value in ("01", "'a'", '"open', f'"{long_text}": 1')
        ),
        with_raw_field(long_text, "1") + f' "{long_text}":',
    ]

    def parse_with_stdlib(text):
        with suppress(ValueError):
            record = json.loads(text)
            if isinstance(record.get("html", ""), str) and "fetched_at" not in record:
                return True, record["url"], record.get("html"), record.get("final_url")
        return False, None, None, None

    parsed_df = parse_feed(frame(spark, "capture_feed", enumerate(lines)))
    expected = [
        (line_id, *parse_with_stdlib(text)) for line_id, text in enumerate(lines)
    ]
    assert sum(row[1] for row in expected) == 5
    assert_same_rows(
        parsed_df.select("line_id", "accepted", "url", "html", "final_url"), expected
    )


def test_large_page_is_parsed_without_truncation(spark):
    parsed_df = parse_feed(
        frame(spark, "capture_feed", [(1, line(html="x" * 25_000_000))])
    )
    assert_same_rows(parsed_df.selectExpr("length(html)"), [(25_000_000,)])


def test_load_feed_splits_lines_into_captures_and_quarantine(spark, tmp_path):
    valid_line = line(html='é "\N{LOCK}"\n', fetched_at="2025-03-08T00:00:00Z")
    (tmp_path / "feed.jsonl").write_bytes(
        f"{valid_line}\r\n\nWARN restarted\n{valid_line}\n".encode()
    )
    snapshot = intake.load_feed(
        spark, str(tmp_path / "feed.jsonl"), str(tmp_path / "loaded")
    )
    captures_df = snapshot.read("captures").select(
        "page_id", "url", "html", "final_url", "fetched_at"
    )
    assert_same_rows(captures_df, [(1, "u", 'é "\N{LOCK}"\n', None, START_TIME)] * 2)
    assert_same_rows(
        snapshot.read("quarantine").select("json_text"), [("",), ("WARN restarted",)]
    )


def test_read_feed_preserves_line_order_across_splits(spark, tmp_path):
    lines = [str(i) for i in range(3000)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:500]))
    (tmp_path / "b.jsonl").write_text("\n".join(lines[500:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        ordered_rows = (
            read_feed(spark, str(tmp_path)).orderBy("origin", "line_id").collect()
        )
    assert [row.json_text for row in ordered_rows] == lines


def test_load_files_ingests_or_quarantines_every_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("siteroster.sources.files.NAMES_AT_A_TIME", 4)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    files = {
        "a b%20é+.html": ("é".encode(), "ok", "é"),
        "marked.html": (f"{bom}{bom}x".encode(), "ok", f"{bom}x"),
        "empty.html": (b"", "ok", ""),
        "latin.html": ("é".encode("latin-1"), "bad_encoding", None),
        "surrogate.html": (b"\xed\xa0\x80", "bad_encoding", None),
        "_layouts_a.html": (b"a", "ok", "a"),
        ".hidden.html": (b"hidden", "ok", "hidden"),
        "b.html._COPYING_": (b"b", "ok", "b"),
        "a:[1]{2}*.gz": (b"plain", "ok", "plain"),
        "stray.html": (b"", "unlisted", None),
    }
    (tmp_path / "my filés" / "gone.html").mkdir(parents=True)
    for name, (content, *_) in files.items():
        (tmp_path / "my filés" / name).write_bytes(content)
    manifest = [
        (name, "u", None, None)
        for name in [*files, "gone.html"]
        if name != "stray.html"
    ]
    pq.write_table(arrow_table("capture_manifest", manifest * 2), tmp_path / "manifest")

    paths = (str(tmp_path / name) for name in ("my filés", "manifest", "loaded"))
    snapshot = intake.load_files(spark, *paths)
    assert_same_rows(
        snapshot.read("captures").select("file_path", "html"),
        [(name, html) for name, (_, outcome, html) in files.items() if outcome == "ok"],
    )
    assert_same_rows(
        snapshot.read("quarantine").select("file_path", "outcome"),
        [(name, outcome) for name, (_, outcome, _) in files.items() if outcome != "ok"]
        + [("gone.html", "missing_file")],
    )


def test_pages_are_deduplicated_by_fetch_time_then_source_priority(spark, tmp_path):
    def to_json_line(row: tuple) -> str:
        return line(url=row[1], html=row[2], fetched_at=f"{row[4]:%Y-%m-%dT%H:%M:%SZ}")

    feed_captures = [
        detail(0, "a", ["feed"]),
        detail(0, "b", ["early-line"]),
        detail(0, "b", ["feed"]),
    ]
    file_captures = [
        listing(0, "abc"),
        detail(0, "b", ["file"]),
        detail(0, "c", ["file"], minute=1),
    ]
    data_dir = write_data_folder(
        tmp_path,
        sites=[(1, SITE)],
        captures=[detail(-5, "a", ["table"]), detail(7, "c", ["table"])],
        capture_feed=enumerate([*map(to_json_line, feed_captures), "cut"]),
        capture_files=[
            ("stray", b"x"),
            *((str(n), row[2].encode()) for n, row in enumerate(file_captures)),
        ],
        capture_manifest=[
            (str(n), row[1], None, row[4]) for n, row in enumerate(file_captures)
        ],
    )
    sources = CaptureSources.of_folder(data_dir)
    output_config = jobs.OutputConfig(str(tmp_path / "saved"))
    snapshot = jobs.extract_memberships(
        spark, table_path(data_dir, "sites"), sources, output_config
    )
    assert_same_rows(
        snapshot.read("Users").select("group_uid", "user_uid"),
        [("a", "table"), ("b", "feed"), ("c", "file")],
    )
    assert_same_rows(snapshot.read("quarantine/lines").select("json_text"), [("cut",)])
    assert_same_rows(snapshot.read("quarantine/files"), [("stray", b"x")])


@pytest.mark.parametrize("packed", [True, False])
def test_parses_only_latest_requested_pages_and_reads_feed_once(
    spark, tmp_path, packed
):
    def build_capture(uid, user, minute, site=SITE):
        return detail(minute, uid, [user], minute=minute, site=site)

    def to_json_line(row: tuple) -> str:
        return line(url=row[1], html=row[2], fetched_at=f"{row[4]:%Y-%m-%dT%H:%M:%SZ}")

    def build_source_captures(latest_uid):
        stale_captures = [build_capture(uid, "needless", ord(uid)) for uid in "abc"]
        return [
            build_capture(latest_uid, f"in-{latest_uid}", 500),
            *stale_captures,
            build_capture("a", "needless", 900, OTHER_SITE),
        ]

    file_captures = [listing(0, "abc"), *build_source_captures("c")]
    files = [
        ("stray", b"needless"),
        *((str(n), row[2].encode()) for n, row in enumerate(file_captures)),
    ]
    data_dir = write_data_folder(
        tmp_path,
        sites=[(1, SITE)],
        captures=build_source_captures("a"),
        capture_feed=enumerate([*map(to_json_line, build_source_captures("b")), "cut"]),
        capture_files=files,
        capture_manifest=[
            (str(n), row[1], None, row[4]) for n, row in enumerate(file_captures)
        ],
    )
    sources = CaptureSources.of_folder(data_dir)
    if not packed:
        sources = replace(sources, files=str(tmp_path / "loose"))
        (tmp_path / "loose").mkdir()
        for name, content in files:
            (tmp_path / "loose" / name).write_bytes(content)

    def parse_or_fail(pages_df, *args):
        is_unexpected = F.col("html").contains("needless")
        html = F.when(is_unexpected, F.raise_error("parsed in vain")).otherwise(
            F.col("html")
        )
        return parse_pages(pages_df.withColumn("html", html), *args)

    with (
        mock.patch("siteroster.operators.captures.parse_pages", parse_or_fail),
        parquet_paths_read() as paths,
    ):
        output_config = jobs.OutputConfig(str(tmp_path / "saved"))
        snapshot = jobs.extract_memberships(
            spark, table_path(data_dir, "sites"), sources, output_config
        )
    assert_same_rows(
        snapshot.read("Users").select("user_uid"), [("in-a",), ("in-b",), ("in-c",)]
    )
    assert_same_rows(snapshot.read("quarantine/lines").select("json_text"), [("cut",)])
    assert_same_rows(snapshot.read("quarantine/files"), [("stray", b"needless")])
    assert paths.count(sources.feed) == 1
    pool = CapturePool(spark, sources)
    for result_df in (
        pool.latest_pages(site_list(spark, SITE)),
        pool.quarantine()["lines"](),
    ):
        assert "from_json" not in executed_plan(result_df)


def test_invalid_latest_file_fails_page_without_fallback_to_older_file(spark, tmp_path):
    latest_files = {
        "absent": (None, LOGIN_URL, "missing_page"),
        "signed-out": (b"\xff", LOGIN_URL, "login_redirect"),
        "undecodable": (b"\xff", None, "parse_error"),
        "empty": (b"", None, "not_ready"),
    }
    files, manifest = [], []
    for uid, (content, final_url, _) in latest_files.items():
        _, url, html, *_ = detail(0, uid, "u")
        manifest += [(f"old-{uid}", url, None, None), (uid, url, final_url, START_TIME)]
        files += [(f"old-{uid}", html.encode())] + [(uid, content)] * (
            content is not None
        )
    data_dir = write_data_folder(
        tmp_path, capture_files=files, capture_manifest=manifest
    )
    pages_df = CapturePool(spark, CaptureSources.of_folder(data_dir)).latest_pages(
        site_list(spark, SITE)
    )
    assert_same_rows(
        pages_df.select("origin", "status", "users"),
        [(uid, status, None) for uid, (*_, status) in latest_files.items()],
    )


def test_row_group_with_thousands_of_large_pages_fits_in_heap(spark, tmp_path):
    html = detail_page(["someone"]) + f'<input type="hidden" value="{"x" * 200_000}">'
    rows = (capture(page_id, "u", f"{html}{page_id}") for page_id in range(4200))
    source_path = tmp_path / "0.parquet"
    pq.write_table(
        arrow_table("captures", rows),
        source_path,
        compression="zstd",
        write_batch_size=8,
    )
    for i in range(1, 4):
        (tmp_path / f"{i}.parquet").hardlink_to(source_path)
    captures_df = read_parquet(spark, str(tmp_path), "captures")
    items_df = html_container_items(
        captures_df, {"users": content_selectors()["users"]}, False
    )
    assert items_df.count() == 4 * 4200


def test_packed_files_use_broadcast_join_with_manifest(spark, data_root, many_tasks):
    data_dir = str(data_root / "sf0.001")
    files = RawFiles.at(spark, table_path(data_dir, "capture_files"))
    plan = executed_plan(files.checked(read_table(spark, data_dir, "capture_manifest")))
    assert re.search(r"BroadcastHashJoin .*RightOuter, BuildLeft", plan)


def test_invalid_source_config_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one"):
        CaptureSources()
    with pytest.raises(ValueError, match="manifest"):
        CaptureSources(files="somewhere")
    with pytest.raises(ValueError, match="unknown format"):
        scan_pages(spark, "somewhere", "xml")
