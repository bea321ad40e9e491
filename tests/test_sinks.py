"""Test that sinks round-trip data losslessly and never overwrite existing output."""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from siteroster.sinks.datasets import FORMATS, read_dataset, write_dataset
from siteroster.sinks.sheets import HEADERS, read_site_sheets, write_site_sheets
from siteroster.sinks.snapshots import (
    IncompleteSnapshot,
    Snapshot,
    next_snapshot_names,
    write_snapshot,
)
from tests.builders import OTHER_SITE, SITE, at, frame
from tests.support import assert_same_rows

SPECIAL_CHARACTERS = (
    '""\\,, \t\r\n\n#\'aé\0\N{LOCK}\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}'
)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("format", FORMATS)
def test_dataset_round_trip_preserves_all_values(spark, folder, format):
    texts = [None, "", "null", "x" * 100_000, *generate_edge_case_texts(3000)]
    rows = [
        (a, n, at(n + 1e-6), b)
        for n, (a, b) in enumerate(zip(texts, texts[::-1], strict=True))
    ]
    rows += [(None, None, None, None), ("a", None, None, "b"), ("a", None, None, "b")]
    df = frame(spark, "a string, n int, `the time` timestamp, b string", rows)
    write_dataset(df, folder / "full", format)
    write_dataset(df.limit(0), folder / "empty", format)
    assert_same_rows(read_dataset(folder / "full"), rows)
    assert read_dataset(folder / "empty").dtypes == df.dtypes
    assert read_dataset(folder / "empty").isEmpty()


def test_write_dataset_leaves_no_partial_output_and_never_overwrites(spark, folder):
    with pytest.raises(PySparkException):
        write_dataset(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), folder
        )
    assert not folder.exists()
    write_dataset(spark.range(2), folder)
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(5), folder)
    assert read_dataset(folder).count() == 2


def test_snapshots_use_first_available_name(spark, folder):
    (folder / "out").create()
    folder.create_file("out_2", "a file, not a folder")
    snapshots = [
        write_snapshot({"t": spark.range(row_count)}, folder) for row_count in (1, 2)
    ]
    row_counts = {
        snapshot.folder.name: snapshot.read("t").count() for snapshot in snapshots
    }
    assert row_counts == {"out_1": 1, "out_3": 2}
    assert (folder / "out").names() == []
    assert folder.read_file("out_2") == "a file, not a folder"


def test_incomplete_snapshot_reserves_its_name_and_cannot_be_read(spark, folder):
    incomplete_snapshot = Snapshot.claim(folder, run_id="first")
    write_dataset(spark.range(1), incomplete_snapshot.folder / "t")
    with pytest.raises(IncompleteSnapshot):
        incomplete_snapshot.read("t")
    assert Snapshot.claim(folder, run_id="second").folder.name == "out_1"
    assert Snapshot.claim(folder, run_id="first").folder.name == "out"


def test_next_snapshot_names_fill_gaps_and_use_exact_matching(spark):
    cases = {
        "gap": (["a.b", "a.b", "a.b_2"], "a.b_1"),
        "lookalikes": (
            ["a.b", "A.b_1", "a.b_01", "a.b_0", "axb_1", "a.b_1\n"],
            "a.b_1",
        ),
        "no base": (["a.b_1"], "a.b"),
        "full": (["a.b", *(f"a.b_{n}" for n in range(1, 11))], "a.b_11"),
    }
    existing_snapshots = [
        (site, name) for site, (names, _) in cases.items() for name in names
    ]
    assert_same_rows(
        next_snapshot_names(
            frame(spark, "site_url string, snapshot_name string", existing_snapshots),
            "a.b",
        ),
        [
            (site, next_name, len(set(names)))
            for site, (names, next_name) in cases.items()
        ],
    )


def test_sheets_are_written_as_ordered_csv_and_split_across_files(
    spark, folder, many_tasks
):
    records = [
        ["g", "", str(i), text] for i, text in enumerate(generate_edge_case_texts(250))
    ]
    rows = [(SITE, *record, i // 7, i % 7) for i, record in enumerate(records)]
    sheet_dfs = {
        sheet: frame(
            spark,
            f"site_url string, {' string, '.join(headers)} string, group_pos int, item_pos int",
            random.Random(0).sample(rows, len(rows)) if sheet == "Users" else [],
        )
        for sheet, headers in HEADERS.items()
    }
    sites = [SITE, SITE.replace("pmo", "PMO"), OTHER_SITE]
    write_site_sheets(
        frame(spark, "site_url string", zip(sites)),
        sheet_dfs,
        folder,
        records_per_file=20,
    )

    assert len({name.lower() for name in folder.names("site=*")}) == 3
    (site_dir,) = Path(folder.path).glob("site=acme.pmo.*")
    assert {path.name for path in site_dir.iterdir()} == {
        f"sheet={sheet}" for sheet in HEADERS
    }
    files = sorted(site_dir.glob("sheet=Users/*.csv"))
    assert len({file.name.split("-")[1] for file in files}) > 1
    for file, start in zip(files, range(0, 250, 20), strict=True):
        with file.open(newline="", encoding="utf-8") as csv_file:
            assert list(csv.reader(csv_file)) == [
                [*HEADERS["Users"].values()],
                *records[start:][:20],
            ]
    assert_same_rows(
        read_site_sheets(folder),
        [
            (site, sheet, 0, [*HEADERS[sheet].values()])
            for site in sites
            for sheet in HEADERS
        ]
        + [
            (SITE, "Users", line_no, record)
            for line_no, record in enumerate(records, start=1)
        ],
    )
