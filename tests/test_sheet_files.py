"""Test sheet exports for many sites: file I/O runs in tasks and matches Spark's own output."""

from pathlib import Path
from unittest import mock

import pyarrow as pa
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.functions.sheet_files import write_files
from siteroster.sinks.sheets import read_site_sheets, write_site_sheets
from tests.builders import SITE, frame, listing
from tests.support import assert_same_rows, collect_stages
from tests.test_sinks import generate_edge_case_texts

MANY_SITES = [SITE.replace("pmo", f"s{i}") for i in range(150)]
LISTINGS = {
    "sites": list(enumerate(MANY_SITES)),
    "captures": [listing(i, "g", site=site) for i, site in enumerate(MANY_SITES)],
}


def test_sheet_export_stages_use_fewer_tasks_than_sites(spark, ask):
    def export_sheets():
        assert ask("export_site_sheets", LISTINGS).count() == 4 * len(MANY_SITES)

    assert max(
        stage.numTasks() for stage in collect_stages(spark, export_sheets)
    ) < len(MANY_SITES)


def test_hadoop_fallback_writes_same_sheets_as_arrow(spark, folder):
    # Synthetic values and names that need quoting or escaping.
    texts = [*generate_edge_case_texts(2000), "x" * 200_000, "￿"]
    sites = [SITE, SITE.replace("pmo", "a%20b=c é")]
    rows = [(sites[n % 2], text, texts[-n], n) for n, text in enumerate(texts)]
    df = frame(spark, "site_url string, a string, b string, n int", rows)

    def round_trip(output_folder):
        sites_df = df.select("site_url").distinct()
        headers = {"A:B": {"a": "A", "b": "B"}}
        write_site_sheets(sites_df, {"A:B": df}, output_folder, headers, 400, ["n"])
        files = sorted(Path(output_folder.path).glob("site=*/*/*"))
        contents = [
            (file.parent.relative_to(output_folder.path), file.read_bytes())
            for file in files
        ]
        records_df = read_site_sheets(output_folder).filter(F.col("line_no") > 0)
        assert_same_rows(
            records_df, [(site, "A:B", n // 2 + 1, [a, b]) for site, a, b, n in rows]
        )
        return contents

    arrow_contents = round_trip(folder / "direct")
    with mock.patch.object(Folder, "arrow_uri", return_value="unknown://store/path"):
        assert round_trip(folder / "hadoop") == arrow_contents


def test_write_files_is_idempotent_on_task_retry(tmp_path):
    columns = {
        "site": ["s"] * 3,
        "sheet": ["A"] * 3,
        "file": [0, 0, 1],
        "line": ["a", "b", "c"],
    }
    batch = pa.record_batch(columns)
    for _ in range(2):
        assert not list(write_files(iter([batch[:1], batch[1:]]), tmp_path.as_uri()))
    assert [file.read_text() for file in sorted(tmp_path.glob("*/*/*"))] == ["ab", "c"]


def test_failure_report_stages_use_fewer_tasks_than_sites(spark, ask):
    def deliver_sheets():
        lines_df = ask("deliver_pooled_sheets", sites=LISTINGS["sites"]).drop("fields")
        assert_same_rows(
            lines_df, [(site, "Failures", n) for site in MANY_SITES for n in (0, 1)]
        )

    assert max(
        stage.numTasks() for stage in collect_stages(spark, deliver_sheets)
    ) < len(MANY_SITES)


def test_single_file_sheets_round_trip_with_one_shuffle(spark, folder):
    row_count = 6000
    rows = [(MANY_SITES[n % 3], str(n), -n) for n in range(row_count)]
    df = frame(spark, "site_url string, a string, n int", rows)

    def round_trip():
        sites_df = df.select("site_url").distinct()
        write_site_sheets(sites_df, {"A": df}, folder, {"A": {"a": "A"}}, order=["n"])
        headers = [(site, "A", 0, ["A"]) for site in MANY_SITES[:3]]
        records = [
            (site, "A", (row_count - 1 + n) // 3 + 1, [a]) for site, a, n in rows
        ]
        assert_same_rows(read_site_sheets(folder), headers + records)

    assert (
        sum(stage.shuffleWriteRecords() for stage in collect_stages(spark, round_trip))
        < 1.1 * row_count
    )


def test_sheets_are_split_only_above_records_per_file_limit(spark, folder):
    rows_per_site = dict(zip(MANY_SITES, (0, 3, 4, 5, 8, 9), strict=False))
    rows = [
        (site, str(n), n or None)
        for site, row_count in rows_per_site.items()
        for n in range(row_count)
    ]
    df = frame(spark, "site_url string, a string, n int", rows[::-1])
    sites_df = frame(spark, "site_url string", [(site,) for site in rows_per_site])
    write_site_sheets(sites_df, {"A": df}, folder, {"A": {"a": "A"}}, 4, ["n"])
    file_counts = [
        len(list(site_dir.glob("*/*.csv")))
        for site_dir in sorted(Path(folder.path).glob("site=*"))
    ]
    assert file_counts == [1, 1, 1, 2, 2, 3]
    records = [(site, "A", int(a) + 1, [a]) for site, a, _ in rows]
    assert_same_rows(
        read_site_sheets(folder),
        records + [(site, "A", 0, ["A"]) for site in rows_per_site],
    )
