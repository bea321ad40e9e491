"""Tests for the CLI, run in-process with the shared test SparkSession."""

import json

import pytest

from siteroster import catalog, cli
from siteroster.sinks.snapshots import Snapshot
from siteroster.sources.tables import table_path
from tests.builders import detail, listing, write_data_folder
from tests.support import assert_same_rows

SITE = "https://acme.intranet.test/sites/pmo/"
CAPTURES = [listing(1, "g", site=SITE), detail(2, "g", ["someone"], "c", site=SITE)]


@pytest.fixture
def run(spark, monkeypatch, capsys, tmp_path):
    """Return a CLI runner that expands ``@`` to the input folder and returns stdout and stderr."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    manifest = [(f"{row[0]}.html", row[1], None, None) for row in CAPTURES]
    write_data_folder(
        tmp_path, sites=[(1, SITE)], captures=CAPTURES, capture_manifest=manifest
    )
    (tmp_path / "sites.txt").write_text(f"{SITE}\n")
    lines = (
        json.dumps(dict(page_id=row[0], url=row[1], html=row[2])) for row in CAPTURES
    )
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    for name in ("files", "inbox"):
        (tmp_path / name).mkdir()
    for page_id, _, html, *_ in CAPTURES:
        (tmp_path / "files" / f"{page_id}.html").write_text(html)
    (tmp_path / "inbox" / "1.parquet").hardlink_to(
        table_path(str(tmp_path), "captures")
    )

    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
            == exit_code
        )
        return "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize(
    "source",
    [
        "--captures @/captures.parquet --format csv",
        "--feed @/feed.jsonl --run-id nightly",
        "--files @/files --manifest @/capture_manifest.parquet",
    ],
)
def test_extract(run, folder, source):
    output = run(
        f"extract --sites @/sites.txt {source} --domain intranet.test --output @/work"
    )
    assert (folder / "out").path in output
    assert_same_rows(
        Snapshot(folder / "out").read("Users"),
        [(SITE, "g", "G", "someone", "SOMEONE", 0, 0)],
    )


@pytest.mark.parametrize(
    "source",
    [
        "--captures @/captures.parquet",
        "--feed @/feed.jsonl",
        "--files @/files --manifest @/capture_manifest.parquet",
    ],
)
def test_sheets(run, folder, tmp_path, source):
    command = f"sheets --site {SITE} {source} --output @/work --name audit"
    assert "https://TENANT.sharepoint.example/sites/NAME/" in run(command, exit_code=1)
    run(f"{command} --domain intranet.test")
    assert Snapshot(folder / "audit").is_complete
    (sheet,) = tmp_path.glob("work/audit/sheets/*/sheet=Users/*.csv")
    assert (
        sheet.read_text()
        == "Group UID,Group Name,User UID,User Name\ng,G,someone,SOMEONE\n"
    )


@pytest.mark.parametrize(
    "command",
    ["load-feed @/feed.jsonl", "load-files @/files @/capture_manifest.parquet"],
)
def test_loaded_captures_can_be_extracted(run, folder, command):
    run(f"{command} --output @/work")
    captures = Snapshot(folder / "out").read("captures")
    assert captures.dropna(subset=["page_id", "received_at"]).count() == 2
    source = "--captures @/work/out/captures"
    run(f"extract --sites @/sites.txt {source} --domain intranet.test --output @/work")
    assert_same_rows(
        Snapshot(folder / "out_1").read("Users").select("user_uid"), [("someone",)]
    )


def test_archive_then_query(run):
    run(
        "archive --sites @/sites.txt --feed @/feed.jsonl --domain intranet.test --data @/work"
    )
    assert "SOMEONE" in run("query user_access_profiles --data @/work")


def test_stream(run):
    command = "stream group-users --inbox @/inbox --state @/work --domain intranet.test"
    assert "--sites" in run(command, exit_code=1)
    assert "SOMEONE" in run(f"{command} --sites @/sites.txt")


def test_queries(run, folder):
    assert len(run("list").splitlines()) == len(catalog.queries())
    run("query latest_captures --data @ --output @/work")
    assert Snapshot(folder / "out").read("latest_captures").count() == 2


@pytest.mark.parametrize(
    "name", ["listing_requests", "group_users", "effective_access", "last_good_users"]
)
def test_queries_accept_domain_option(run, folder, name):
    run(f"query {name} --data @ --domain intranet.test --output @/work")
    assert_same_rows(Snapshot(folder / "out").read(name).select("site_url"), [(SITE,)])
