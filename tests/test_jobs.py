"""End-to-end job tests: saved outputs, resuming after interruption, and idempotency."""

import csv
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from siteroster import Extraction
from siteroster.audit.changes import membership_history
from siteroster.crawl.history import compact_captures
from siteroster.folders import Folder
from siteroster.layout import DETAIL_PATH, LISTING_PATH
from siteroster.plans import jobs, merge
from siteroster.plans.archiving import archive_extraction
from siteroster.plans.incremental import IncrementalUsers
from siteroster.plans.publish import CurrentExports
from siteroster.sinks.datasets import read_dataset
from siteroster.sinks.sheets import read_site_sheets
from siteroster.sinks.snapshots import IncompleteSnapshot, Snapshot
from siteroster.sources.archive import Archive
from siteroster.sources.pool import CaptureSources
from siteroster.sources.tables import table_path
from siteroster.workspace import stage
from tests.builders import (
    OTHER_SITE,
    SITE,
    archive,
    at,
    capture,
    detail,
    build_export,
    frame,
    listing,
    merge_tables,
    site_list,
    write_data_folder,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    parquet_paths_read,
    count_rows_read,
    stopping_before,
)


@pytest.fixture
def inputs(tmp_path):
    captures = [listing(1, "aab"), detail(2, "a", "uu", "dc")]
    data_dir = write_data_folder(tmp_path / "in", sites=[(1, SITE)], captures=captures)
    return table_path(data_dir, "sites"), table_path(data_dir, "captures")


@pytest.mark.parametrize(
    ("table", "format"),
    [("pages", "parquet"), ("Groups", "csv"), ("errors", "parquet")],
)
def test_interrupted_run_resumes_without_rewrites_or_duplicates(
    spark, inputs, folder, table, format
):
    def run_job(output: jobs.OutputConfig) -> Snapshot:
        return jobs.extract_memberships(
            spark, inputs[0], CaptureSources(inputs[1]), output
        )

    saved_tables = []
    output = jobs.OutputConfig(
        folder.path, format=format, run_id="nightly", on_saved=saved_tables.append
    )
    with stopping_before(table), pytest.raises(InterruptedError):
        run_job(output)
    with pytest.raises(IncompleteSnapshot):
        Snapshot(folder / "out").read("Users")

    mtimes_after_interrupt = get_file_mtimes(folder)
    resumed = run_job(output)
    mtimes_after_resume = get_file_mtimes(folder)
    assert mtimes_after_interrupt.items() <= mtimes_after_resume.items()
    assert run_job(output).folder.path == resumed.folder.path
    assert get_file_mtimes(folder) == mtimes_after_resume
    assert saved_tables == [
        "_work/sites",
        "_work/pages",
        "Users",
        "Groups",
        "Categories",
        "errors",
    ]

    uninterrupted = run_job(replace(output, run_id=None))
    assert folder.names() == ["out", "out_1"]
    assert jobs.read_saved_rows(resumed).count() == 12
    assert_same_rows(jobs.read_saved_rows(resumed), jobs.read_saved_rows(uninterrupted))


def test_csv_tables_match_sheet_headers_and_row_order(spark, inputs, folder):
    output = jobs.OutputConfig(folder.path, format="csv")
    snapshot = jobs.extract_memberships(
        spark, inputs[0], CaptureSources(inputs[1]), output
    )
    files = sorted(Path(snapshot.part("Categories").path).glob("*.csv"))
    records = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    actual = [(row["Category Name"], row["group_pos"]) for row in records]
    assert actual == [("C", "0"), ("C", "1"), ("D", "0"), ("D", "1")]


def test_resumed_run_uses_original_inputs(spark, inputs, folder, tmp_path):
    output = jobs.OutputConfig(folder.path, run_id="nightly")
    with stopping_before("Groups"), pytest.raises(InterruptedError):
        jobs.extract_memberships(spark, inputs[0], CaptureSources(inputs[1]), output)
    edited_path = table_path(
        write_data_folder(tmp_path / "edited", sites=[(1, OTHER_SITE)]), "sites"
    )
    resumed = jobs.extract_memberships(
        spark, edited_path, CaptureSources("/no/longer/there"), output
    )
    assert_same_rows(resumed.read("Groups").select("site_url"), [(SITE,)] * 3)
    assert_same_rows(
        resumed.read("errors").select("site_url", "group_uid"), [(SITE, "b")]
    )
    assert jobs.extract_memberships(
        spark, "/gone", CaptureSources("/gone"), output
    ).is_complete


def test_extract_one_site_saves_sheets_and_reports_failed_groups(
    spark, inputs, folder, caplog
):
    (folder / "out").create()
    snapshot = jobs.extract_one_site(
        spark, f" {SITE}/ ", CaptureSources(inputs[1]), folder.path
    )
    assert snapshot.folder.name == "out_1"
    categories = read_site_sheets(snapshot.part(jobs.SHEETS_FOLDER)).filter(
        "sheet = 'Categories'"
    )
    first_column = [row.fields[0] for row in categories.orderBy("line_no").collect()]
    assert first_column == ["Category UID", *"ccdd"]
    assert_same_rows(
        snapshot.read("errors").select("group_uid", "reason"), [("b", "missing_page")]
    )
    report = (
        read_site_sheets(snapshot.part(jobs.REPORTS_FOLDER))
        .filter("line_no = 1")
        .first()
    )
    assert report.fields == [
        "detail",
        "b",
        "B",
        f"{SITE}{DETAIL_PATH}b",
        "missing_page",
    ]
    assert "group 'B' (b) failed: missing_page" in caplog.text


def test_extract_one_site_saves_nothing_for_invalid_url_or_missing_listing(
    spark, inputs, folder
):
    with pytest.raises(
        jobs.InvalidSiteAddress, match="https://TENANT.sharepoint.example/sites/NAME/"
    ):
        jobs.extract_one_site(
            spark, "it's not a site", CaptureSources(inputs[1]), folder.path
        )
    with pytest.raises(jobs.ListingUnavailable, match="missing_page"):
        jobs.extract_one_site(spark, OTHER_SITE, CaptureSources(inputs[1]), folder.path)
    assert not folder.exists()


def test_incremental_users_handles_out_of_order_batches(spark, folder):
    failed_detail = capture(9, SITE + DETAIL_PATH + "b", None, minute=9)
    late_and_new_details = [
        detail(4, "a", "x", minute=1),
        detail(5, "b", "w", minute=6),
    ]
    steps = [
        ([detail(1, "a", "u", minute=5), detail(2, "b", "v", minute=5)], []),
        ([listing(3, "ab", minute=5)], [("a", "u", 0), ("b", "v", 1)]),
        (late_and_new_details, [("a", "u", 0), ("b", "w", 1)]),
        ([listing(6, "b", minute=7)], [("b", "w", 0)]),
        ([capture(7, SITE + LISTING_PATH, "", minute=8)], []),
        ([listing(8, "ba", minute=9), failed_detail], [("a", "u", 1)]),
    ]
    for batch_id, (captures, expected) in enumerate(steps):
        users = IncrementalUsers(folder, site_list(spark, SITE))
        users.apply(str(batch_id), frame(spark, "captures", captures))
        assert_same_rows(
            users.read().select("group_uid", "user_uid", "group_pos"), expected
        )

    mtimes_before = get_file_mtimes(folder)
    users.apply("1", frame(spark, "captures", steps[1][0]))
    assert get_file_mtimes(folder) == mtimes_before
    assert users.batches == list("012345")


@pytest.mark.parametrize("bucket_bytes", [32 << 20, 5000])
def test_rows_read_per_batch_do_not_scale_with_table_size(spark, folder, bucket_bytes):
    def build_captures(sites, groups, users, minute):
        pages = [listing(0, groups, minute, site) for site in sites]
        return pages + [
            detail(0, g, users, (), minute, site) for site in sites for g in groups
        ]

    groups = [f"g{i}" for i in range(19)]
    rows_read = {}
    for site_count in (100, 1000):
        sites = [SITE.replace("pmo", f"s{i}") for i in range(site_count)]
        sites_df = stage(site_list(spark, *sites))
        users = IncrementalUsers(
            folder / str(site_count), sites_df, bucket_bytes=bucket_bytes
        )
        users.apply(
            "all",
            stage(frame(spark, "captures", build_captures(sites, groups, "u", 0))),
        )
        batch = frame(spark, "captures", build_captures(sites[:5], groups, "v", 1))
        with parquet_paths_read() as paths:
            rows_read[site_count] = count_rows_read(
                spark, partial(users.apply, "some", batch)
            )
        assert_same_rows(
            users.read().groupBy("user_uid").count(),
            [("u", 19 * site_count - 95), ("v", 95)],
        )

    assert rows_read[1000] <= 2 * rows_read[100] and rows_read[1000] < 10_000
    scanned_user_paths = {
        path for path in paths if "/users/" in path and ".all" in path
    }
    buckets = list(Path(folder.path).glob("1000/users/*/*.all/bucket=*"))
    assert len(scanned_user_paths) <= 5 and (len(buckets) > 5) == (bucket_bytes == 5000)
    assert len(buckets) == 1 or all("bucket=" in path for path in scanned_user_paths)


def test_single_page_batch_does_not_scan_entire_site(spark, folder):
    groups = [f"g{i}" for i in range(5000)]
    captures = [listing(0, groups), *(detail(0, group, "u") for group in groups)]
    users = IncrementalUsers(folder, site_list(spark, SITE))
    users.apply("all", frame(spark, "captures", captures))
    batch = frame(spark, "captures", [detail(1, "g7", "v")])
    assert count_rows_read(spark, partial(users.apply, "one", batch)) < 1500
    assert_same_rows(users.read().groupBy("user_uid").count(), [("u", 4999), ("v", 1)])


def test_batch_without_listings_reads_no_stored_users(spark, folder):
    users = IncrementalUsers(folder, site_list(spark, SITE))
    user_uids = [f"u{i}" for i in range(2000)]
    users.apply(
        "all", frame(spark, "captures", [listing(0, "a"), detail(1, "a", user_uids)])
    )
    pages = [
        detail(2, "a", "v", minute=1),
        capture(3, None, ""),
        capture(4, "elsewhere", None),
    ]
    assert (
        count_rows_read(
            spark, partial(users.apply, "one", frame(spark, "captures", pages * 2))
        )
        < 200
    )
    assert_same_rows(users.read().select("group_uid", "user_uid"), [("a", "v")])


def test_batch_interrupted_between_table_writes_completes_on_retry(spark, folder):
    users = IncrementalUsers(folder, site_list(spark, SITE))
    captures = frame(spark, "captures", [listing(1, "a"), detail(2, "a", "u")])
    with stopping_before("users/*/*"), pytest.raises(InterruptedError):
        users.apply("first", captures)
    assert users.batches == []
    users.apply("first", captures)
    assert_same_rows(users.read().select("user_uid"), [("u",)])


@pytest.fixture
def fresh(spark):
    captures = [
        listing(1, ["ok", "failed", "new"]),
        detail(2, "ok", ["same", "renamed", "joined"]),
    ]
    return Extraction.run(
        site_list(spark, SITE, OTHER_SITE), frame(spark, "captures", captures)
    )


def test_merge_groups_deletes_only_from_sites_with_parsed_listing(spark, folder, fresh):
    table = merge.groups_table(folder)
    existing_rows = [
        (SITE, "ok", "OK"),
        (SITE, "failed", "old"),
        (SITE, "gone", ""),
        (OTHER_SITE, "far", ""),
    ]
    table.apply(
        "stored",
        frame(
            spark,
            table.read().schema.toDDL(),
            [(*r, "About", "", "") for r in existing_rows],
        ),
    )
    actions = merge.merge_groups(table, fresh, "first")
    expected = dict(
        ok="unchanged", failed="updated", new="inserted", gone="deleted", far="kept"
    )
    assert_same_rows(actions.select("group_uid", "action"), expected.items())
    rerun_actions = merge.merge_groups(table, fresh, "second")
    assert_same_rows(
        rerun_actions.select("action").distinct(), [("unchanged",), ("kept",)]
    )
    assert_same_rows(table.read(), actions.filter("action != 'deleted'").drop("action"))


def test_merge_does_not_report_unapplied_changes(spark, folder, fresh):
    table = merge.groups_table(folder)
    merge.merge_groups(table, fresh, "nightly")
    assert_same_rows(
        merge.merge_groups(table, fresh, "nightly").select("action"),
        [("unchanged",)] * 3,
    )
    later_extraction = Extraction.lazy(
        site_list(spark, SITE), frame(spark, "captures", [listing(1, "x")])
    )
    with pytest.raises(ValueError, match="applied before"):
        merge.merge_groups(table, later_extraction, "nightly")


def test_merge_memberships_does_not_treat_failed_pages_as_deletes(spark, folder, fresh):
    expected = [
        (SITE, "ok", "same", "unchanged", "SAME"),
        (SITE, "ok", "renamed", "updated", "RENAMED"),
        (SITE, "ok", "left", "deleted", "SAME"),
        (SITE, "gone", "u", "deleted", "SAME"),
        (SITE, "failed", "u", "kept", "SAME"),
        (OTHER_SITE, "ok", "u", "kept", "SAME"),
    ]
    table = merge.memberships_table(folder)
    table.apply(
        "stored",
        frame(spark, table.read().schema.toDDL(), [(*r[:3], "SAME") for r in expected]),
    )
    actions = merge.merge_memberships(table, fresh, "first")
    assert_same_rows(actions, [*expected, (SITE, "ok", "joined", "inserted", "JOINED")])
    merge.merge_memberships(table, fresh, "second")
    assert table.written_by("second").isEmpty()
    assert_same_rows(table.read(), actions.filter("action != 'deleted'").drop("action"))


def test_published_tables_reflect_latest_run_even_if_empty(spark, folder):
    runs = archive(spark, [{"g": ["old"]}, {"g": ["new", "new"]}, {}])
    exports = CurrentExports(folder)
    loads = [(1, ["new"] * 2), (0, ["new"] * 2), (1, ["new"] * 2), (2, [])]
    for batch_id, (run_id, expected_users) in enumerate(loads):
        exports.load(str(batch_id), runs.only(runs.runs.filter(f"run_id = {run_id}")))
        exports.publish("published_test")
        assert_same_rows(
            spark.sql("SELECT user_uid FROM published_test.users"), zip(expected_users)
        )


def test_publish_rewrites_changed_buckets_and_rebuckets_on_growth(
    spark, folder, tmp_path
):
    def build_run(run_id, site_index, users):
        return build_export(
            run_id, {"g": users}, site=SITE.replace("pmo", f"s{site_index}")
        )

    runs = [build_run(n, n, [f"u{n}-{m}" for m in range(100)]) for n in range(40)]
    runs += [build_run(98, 0, "vw"), build_run(99, 1, [f"x{m}" for m in range(30_000)])]
    full_archive = Archive.read(
        spark, write_data_folder(tmp_path / "in", **merge_tables(*runs))
    )
    exports = CurrentExports(folder, bucket_bytes=20_000)
    bucket_files = []
    row_counts = []
    for batch_id, run_filter in enumerate(
        ("run_id < 98", "run_id = 98", "run_id = 99")
    ):
        exports.load(
            str(batch_id), full_archive.only(full_archive.runs.filter(run_filter))
        )
        exports.publish("bucket_test")
        files = spark.sql(
            "SELECT DISTINCT bucket, input_file_name() FROM bucket_test.users"
        )
        bucket_files.append(set(files.collect()))
        row_counts.append(spark.table("bucket_test.users").count())
    assert row_counts == [4000, 3902, 33_802]
    assert (
        len({row.bucket for row in bucket_files[0] - bucket_files[1]}) == 1
        and bucket_files[0] & bucket_files[1]
    )
    assert len({row.bucket for row in bucket_files[2]}) > 2 * len(
        {row.bucket for row in bucket_files[1]}
    )


def test_archive_extraction_appends_to_existing_runs_idempotently(
    spark, inputs, tmp_path
):
    orphaned_rows = {"export_users": [(2, 0, SITE, "a", "A", "orphan", "")]}
    archive_dir = write_data_folder(
        tmp_path / "given", **merge_tables(build_export(1, {"a": "t"}), orphaned_rows)
    )
    later_dir = write_data_folder(
        tmp_path / "later", captures=[listing(1, "a"), detail(2, "a", "v")]
    )
    for _ in range(2):
        run_folder = archive_extraction(
            spark, inputs[0], CaptureSources(inputs[1]), archive_dir, at(1)
        )
    for minute in (2, 3):
        sources = CaptureSources.of_folder(later_dir)
        archive_extraction(
            spark, inputs[0], sources, archive_dir, at(minute), name="monday"
        )

    updated_archive = Archive.read(spark, archive_dir)
    assert_same_rows(
        updated_archive.runs,
        [(1, SITE, "out", at(0)), (3, SITE, "out_1", at(1)), (4, SITE, "out_2", at(2))],
    )
    assert_same_rows(
        membership_history(updated_archive).select(
            "user_uid", "valid_from", "valid_to"
        ),
        [("t", at(0), at(1)), ("u", at(1), at(2)), ("v", at(2), None)],
    )
    errors = read_dataset(run_folder / "errors").select("run_id", "group_uid", "reason")
    assert_same_rows(errors, [(3, "b", "missing_page")])


def test_compaction_keeps_latest_full_capture_per_series(spark, tmp_path: Path):
    users_per_capture = ["u", "u", "v", "u", "u"]
    rows = [
        detail(i, "a", users, minute=i) for i, users in enumerate(users_per_capture)
    ]
    rows[1] = capture(1, rows[1][1], rows[1][2] + "<p>other markup", 1)
    snapshot = compact_captures(frame(spark, "captures", rows * 2), str(tmp_path))
    assert_same_rows(snapshot.read("captures"), [rows[1], rows[2], rows[4]])
    series = snapshot.read("series").select("first_page_id", "page_id", "capture_count")
    assert_same_rows(series, [(0, 1, 2), (2, 2, 1), (3, 4, 2)])
    assert Folder(spark, str(tmp_path)).names() == ["out"]
