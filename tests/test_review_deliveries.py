"""Check worklists and masked archives against hand-computed results. Accounts and secrets are synthetic."""

import csv
from hashlib import sha256
from pathlib import Path

import pytest

from siteroster import cli
from siteroster.audit.worklists import HEADERS, due_memberships, read_worklists
from siteroster.folders import Folder
from siteroster.sinks.snapshots import Snapshot
from siteroster.sources.archive import Archive
from siteroster.sources.tables import read_table
from tests.builders import (
    OTHER_SITE,
    SITE,
    at,
    build_export,
    merge_tables,
    write_data_folder,
)
from tests.support import assert_same_rows, executed_plan, get_file_mtimes

CUTOFF = at(1440 * 5)
JUST_BEFORE_CUTOFF = CUTOFF - CUTOFF.resolution


@pytest.fixture
def deliver(spark, monkeypatch, tmp_path, folder):
    """Run a CLI command on the given rows and return the snapshot written alongside an existing one."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (folder / "out").create()

    def run_command(command, *tables):
        data_dir = write_data_folder(tmp_path / "in", **merge_tables(*tables))
        mtimes_before = get_file_mtimes(Folder(spark, data_dir))
        common_args = [
            "--data",
            data_dir,
            "--cutoff",
            f"{CUTOFF:%Y-%m-%d}",
            "--output",
            folder.path,
        ]
        assert cli.main([*command, *common_args]) == 0
        assert (
            get_file_mtimes(Folder(spark, data_dir)) == mtimes_before
            and not (folder / "out").names()
        )
        return Snapshot(folder / "out_1")

    return run_command


def build_reviews(*reviews):
    return {"membership_reviews": [(n, *review) for n, review in enumerate(reviews)]}


def test_sole_category_count_handles_nulls_and_duplicates_in_one_shuffle(
    spark, tmp_path
):
    members = {"a": ["u", "u", "v", None], "b": ["u"], "bare": ["u"], None: ["u"]}
    run = build_export(
        1, members, {"a": ["c", "d", "d", None], "b": ["d", "e"], None: ["c"]}
    )
    approvals = build_reviews((SITE, "b", "u", "keep", CUTOFF))
    data_dir = write_data_folder(tmp_path / "in", **merge_tables(run, approvals))
    reviews_df = read_table(spark, data_dir, "membership_reviews")
    due_df = due_memberships(Archive.read(spark, data_dir), reviews_df, CUTOFF)
    assert_same_rows(
        due_df.select("group_uid", "user_uid", "group_name", "sole_categories"),
        [
            ("a", "u", "A", 1),
            ("a", "v", "A", 2),
            ("bare", "u", "BARE", 0),
            (None, "u", "", 0),
        ],
    )
    shuffles = [
        line for line in executed_plan(due_df).splitlines() if "Exchange hash" in line
    ]
    assert sum("user_uid" in line for line in shuffles) == 1


def test_worklist_prioritizes_objections_and_sole_access(deliver):
    members = {"a": ["u", "v", "w", "w", "", None], "b": ["u", "v", "x"]}
    snapshot = deliver(
        ["worklists"],
        build_export(1, {"a": ["left"]}),
        build_export(
            2, members, {"a": ["c", "d", "d", ""], "b": ["d", "e", "f"]}, day=1
        ),
        build_export(3, {"a": ["u"]}, site=OTHER_SITE),
        {"export_users": [(2, 99, SITE, "a", "later name", "w", "later name")]},
        build_reviews(
            (SITE, "a", "u", "keep", at(0)),
            (SITE, "a", "u", "mistake", at(1)),
            (SITE, "a", "v", "keep", JUST_BEFORE_CUTOFF),
            (SITE, "a", "w", "ask again", CUTOFF),
            (SITE, "b", "u", "keep", CUTOFF),
            (OTHER_SITE, "a", "u", "keep", CUTOFF),
        ),
    )
    assert_same_rows(
        read_worklists(snapshot),
        [
            (SITE, "a", "u", "A", "U", "objected", at(1), 1, 1),
            (SITE, "b", "x", "B", "X", "unreviewed", None, 3, 2),
            (SITE, "a", "w", "A", "W", "unreviewed", None, 2, 3),
            (SITE, "b", "v", "B", "V", "unreviewed", None, 2, 4),
            (SITE, "a", "v", "A", "V", "expired", JUST_BEFORE_CUTOFF, 1, 5),
        ],
    )
    (file,) = Path(snapshot.folder.path).rglob("*.csv")
    assert list(csv.reader(file.read_text().splitlines()))[:2] == [
        list(HEADERS.values()),
        ["a", "u", "A", "U", "objected", "2025-03-08T00:01:00.000000Z", "1"],
    ]


def test_masks_only_accounts_inactive_since_cutoff(deliver, tmp_path):
    def pseudonymize(user_uid):
        return sha256(f"made-up-secret|{user_uid}".encode()).hexdigest()

    (tmp_path / "secret").write_text("made-up-secret\n")
    active_users = ["elsewhere", "recent", "reviewed"]
    snapshot = deliver(
        ["mask", "--secret-file", str(tmp_path / "secret")],
        build_export(
            1, {"a": ["gone", "gone", "Recent", "", None, *active_users]}, day=4
        ),
        build_export(2, {"a": ["recent"]}, day=5),
        build_export(3, {}, day=6),
        build_export(4, {"a": ["elsewhere"]}, site=OTHER_SITE),
        {"export_users": [(3, 0, OTHER_SITE, "a", "A", "stray", "STRAY")]},
        build_reviews(
            (SITE, "a", "gone", "keep", JUST_BEFORE_CUTOFF),
            (SITE, "a", "reviewed", None, CUTOFF),
        ),
    )
    assert_same_rows(
        snapshot.read("export_users").select("user_uid", "user_name", "group_name"),
        [
            (pseudonymize(user), None, "A")
            for user in ("gone", "gone", "Recent", "stray")
        ]
        + [
            (user, user and user.upper(), "A")
            for user in ("", None, *active_users, *active_users[:2])
        ],
    )
    assert_same_rows(
        snapshot.read("membership_reviews").select(
            "user_uid", "verdict", "reviewed_at"
        ),
        [
            (pseudonymize("gone"), "keep", JUST_BEFORE_CUTOFF),
            ("reviewed", None, CUTOFF),
        ],
    )
    output_bytes = b"".join(
        path.read_bytes() for path in get_file_mtimes(snapshot.folder)
    )
    assert b"made-up-secret" not in output_bytes and b"gone" not in output_bytes
