"""Tests for the access review reports, using small exports and hand-computed results."""

from datetime import UTC, datetime
from hashlib import sha256

from siteroster.audit.access import ADMINISTRATORS_GROUP
from tests.builders import OTHER_SITE, SITE, at, detail, build_export, listing
from tests.support import assert_same_rows, collect_stages

OTHER_TENANT_SITE = "https://zed.sharepoint.example/sites/x/"
SITES = [(1, SITE), (2, OTHER_SITE), (3, OTHER_TENANT_SITE)]
# Has the same timestamp as the test runs but a lower run ID, so it is never the current run.
SUPERSEDED = build_export(-1, {"old": "uz"}, {"old": "xz"})


def day(offset: int) -> datetime:
    return at(1440 * offset)


def ad_synced_groups(*uids: str, by: str = "DIR") -> list[tuple]:
    return [(uid, uid, "", by, "") for uid in uids]


def test_effective_access(ask):
    captures = [
        listing(1, "baa"),
        detail(2, "a", ["u", ""], "xx"),
        detail(3, "b", [("u", "")], ["x", "y", ""]),
        listing(4, "a", site=OTHER_SITE),
        detail(5, "a", "v", site=OTHER_SITE),
    ]
    assert_same_rows(
        ask("effective_access", sites=SITES, captures=captures),
        [(SITE, "u", "x", "", "X", ["a", "b"]), (SITE, "u", "y", "", "Y", ["b"])],
    )


def test_access_drift_ignores_moves_and_incomplete_sites(ask):
    runs = build_export(1, {"a": "uv"}, {"a": "x"}), build_export(
        2, {"a": "u"}, {"a": "x"}, OTHER_SITE
    )
    captures = [
        listing(1, "b"),
        detail(2, "b", "uw", "x"),
        listing(3, "a", site=OTHER_SITE),
        listing(4, "a", site=OTHER_TENANT_SITE),
        detail(5, "a", "u", "x", site=OTHER_TENANT_SITE),
    ]
    assert_same_rows(
        ask(
            "access_drift_since_export",
            SUPERSEDED,
            *runs,
            sites=SITES,
            captures=captures,
        ),
        [(SITE, "v", "x", "lost", ["a"], 1), (SITE, "w", "x", "gained", ["b"], 1)],
    )


def test_category_exposure(ask):
    members = {"a": "uuv", "b": "u", "c": ["w", "t", ""]}
    export = build_export(1, members, {"a": "xx", "b": ["x", None], "d": "y"})
    assert_same_rows(
        ask(
            "category_exposure",
            SUPERSEDED,
            export,
            build_export(2, {}, {"a": "x"}, OTHER_SITE),
        ),
        [
            (SITE, "x", "X", 2, 2, 0.5),
            (SITE, "y", "Y", 1, 0, 0.0),
            (OTHER_SITE, "x", "X", 1, 0, None),
        ],
    )


def test_access_roles(ask):
    export = build_export(
        1, {"a": "vt", "b": "vt", "c": "u", "d": "w"}, {"a": "x", "b": "y", "c": "yx"}
    )
    assert_same_rows(
        ask("access_roles", SUPERSEDED, export),
        [(SITE, "t", ["x", "y"], 3, 2), (SITE, "w", [], 1, 1)],
    )


def test_user_access_profiles(ask):
    runs = (
        build_export(1, {"a": "u", "b": "u"}, {"a": "xy", "b": "x"}),
        build_export(2, {"a": "u"}, {"a": "x"}, OTHER_TENANT_SITE),
    )
    names = [
        ("u", "Alias"),
        ("u", "Alias"),
        ("u", "Alias"),
        ("v", "b"),
        ("v", "B"),
        ("w", ""),
    ]
    extra_users = [
        (1, 10 + row_no, SITE, "c", "C", *user) for row_no, user in enumerate(names)
    ]
    assert_same_rows(
        ask("user_access_profiles", SUPERSEDED, *runs, export_users=extra_users),
        [
            ("u", "U", 2, 2, 2, 4, 3),
            ("v", "B", 2, 1, 1, 1, 0),
            ("w", None, 0, 1, 1, 1, 0),
        ],
    )


def test_administrator_accounts(ask):
    runs = (
        build_export(1, {ADMINISTRATORS_GROUP: ["u", "u", ""], "a": "vw"}),
        build_export(2, {ADMINISTRATORS_GROUP: "uv"}, site=OTHER_SITE),
        build_export(3, {ADMINISTRATORS_GROUP: "u", "a": "v"}, site=OTHER_TENANT_SITE),
    )
    assert_same_rows(
        ask("administrator_accounts", *runs),
        [
            ("acme", "u", 2, 1, 2, 1),
            ("acme", "v", 1, 0, 2, 0),
            ("zed", "u", 1, 1, 1, 1),
        ],
    )


def test_group_sizes_gives_ties_the_same_rank(ask):
    listed = [
        ("a", None, "", "", ""),
        ("a", "second row", "", "", ""),
        *ad_synced_groups("b", "c"),
    ]
    export = build_export(
        1, {"a": "uuv", "b": "vw", "unlisted": "tuvw"}, {"c": "xxy"}, listed=listed
    )
    assert_same_rows(
        ask("group_sizes", SUPERSEDED, export),
        [
            (SITE, "a", "", 2, 0, 1),
            (SITE, "b", "b", 2, 0, 1),
            (SITE, "c", "c", 0, 2, 3),
        ],
    )


def test_tenant_rollup(ask):
    uppercase_site = SITE.replace("acme", "ACME")
    runs = build_export(1, {"a": "uuv", "b": "u"}), build_export(
        2, {"a": "vw"}, site=uppercase_site
    )
    assert_same_rows(
        ask(
            "tenant_rollup",
            SUPERSEDED,
            *runs,
            build_export(3, {}, site=OTHER_TENANT_SITE),
        ),
        [
            ("site", SITE, 1, 2, 3, 2),
            ("site", uppercase_site, 1, 1, 2, 2),
            ("site", OTHER_TENANT_SITE, 1, 0, 0, 0),
            ("tenant", "acme", 2, 3, 5, 3),
            ("tenant", "zed", 1, 0, 0, 0),
            ("all", "", 3, 3, 5, 3),
        ],
    )


def test_export_integrity(ask):
    listed = [
        (uid, name, "", "", "")
        for uid, name in (("a", "A"), ("a", "copy"), ("b", "edited"))
    ]
    export = build_export(
        1, {"a": ["u", None], "b": "uv", "c": [""]}, {"b": "x", "c": "x"}, listed=listed
    )
    orphan_users = [(1, 99, OTHER_SITE, "a", "A", "u", "U")]
    assert_same_rows(
        ask("export_integrity", export, build_export(2, {}), export_users=orphan_users),
        [
            (1, SITE, True, 3, 5, 2, 1, 2, 2, 3),
            (2, SITE, True, 0, 0, 0, 0, 0, 0, 0),
            (1, OTHER_SITE, False, 0, 1, 0, 0, 0, 1, 0),
        ],
    )


def test_directory_sync_is_fresh_at_exactly_thirty_days(ask):
    sync_times = [
        "06/02/2025 00:00",
        "05/02/2025 23:59",
        "09/03/2025 08:00",
        "29/02/2025 10:00",
        None,
    ]
    listed = [
        (uid, "", "", "DIR", synced_at)
        for uid, synced_at in zip("abcde", sync_times, strict=True)
    ]
    listed += [*ad_synced_groups("f", by=""), *ad_synced_groups("f", "a")]
    assert_same_rows(
        ask("stale_directory_sync", build_export(1, {}, listed=listed)),
        [
            (SITE, "a", "DIR", day(-30), 30, "fresh"),
            (SITE, "b", "DIR", datetime(2025, 2, 5, 23, 59, tzinfo=UTC), 31, "stale"),
            (SITE, "c", "DIR", datetime(2025, 3, 9, 8, tzinfo=UTC), -1, "fresh"),
            (SITE, "d", "DIR", None, None, "unreadable"),
            (SITE, "e", "DIR", None, None, "blank"),
        ],
    )


def test_directory_group_gaps(ask):
    runs = (
        build_export(
            1,
            {"a": "uv", "b": "u", "d": "w"},
            listed=ad_synced_groups(*"abc") + ad_synced_groups("d", by="dir"),
        ),
        build_export(2, {"a": "uv"}, site=OTHER_SITE, listed=ad_synced_groups("a")),
        build_export(
            3, {"a": "z"}, site=OTHER_TENANT_SITE, listed=ad_synced_groups("a")
        ),
    )
    assert_same_rows(
        ask("directory_group_gaps", *runs), [(SITE, "b", "v", "DIR", 2, 2)]
    )


def test_redundant_memberships(ask):
    members = {"a": "uv", "b": "u", "c": "u", "bare": "u", "twin": "v"}
    export = build_export(1, members, {"a": "xy", "b": "xz", "c": "y", "twin": "yx"})
    assert_same_rows(
        ask("redundant_memberships", SUPERSEDED, export),
        [
            (SITE, "a", "u", 2, ["b", "c"]),
            (SITE, "c", "u", 1, ["a"]),
            (SITE, "a", "v", 2, ["twin"]),
            (SITE, "twin", "v", 2, ["a"]),
        ],
    )


def test_grant_on_exactly_half_of_sites_is_a_deviation(ask):
    group = "b0000000-1"
    majority_category = "c0000000-most"
    half_category = "c0000000-half"
    grants_by_site = {
        "s1": [majority_category, half_category],
        "s2": [majority_category, half_category],
        "s3": [majority_category],
        "s4": ["custom"],
        "s5": [""],
    }
    runs = (
        build_export(
            run_id, {}, {group: grants_by_site[site], "own": [half_category]}, site
        )
        for run_id, site in enumerate(grants_by_site)
    )
    assert_same_rows(
        ask("builtin_group_deviations", *runs),
        [
            ("s1", group, half_category, "extra", 2, 4),
            ("s2", group, half_category, "extra", 2, 4),
            ("s4", group, majority_category, "missing", 3, 4),
        ],
    )


def test_group_changes(ask):
    old_groups = [("a", "A", None, "", "monday"), ("b", "B", "", "", "")]
    new_groups = [
        ("a", "A", "", None, "friday"),
        ("b", "Bee", "", "DIR", ""),
        ("b", "B", "", "", ""),
    ]
    runs = (
        build_export(9, {}, listed=old_groups),
        build_export(1, {}, day=1, listed=new_groups),
        build_export(2, {}, day=1),
        build_export(0, {"c": ""}, day=2),
    )
    assert_same_rows(
        ask("group_changes", *runs),
        [
            (1, "b", SITE, "edited", ["group_name", "ad_group"], "B", "Bee"),
            (2, "a", SITE, "deleted", [], "A", None),
            (2, "b", SITE, "deleted", [], "Bee", None),
            (0, "c", SITE, "created", [], None, "C"),
        ],
    )


def test_joiners_movers_leavers(ask):
    runs = (
        build_export(9, {"a": "uvw"}),
        build_export(1, {"a": "uuvt", "b": ["v", ""]}, day=1),
        build_export(2, {}, day=1),
    )
    assert_same_rows(
        ask("joiners_movers_leavers", *runs),
        [(1, SITE, day(1), 9, 1, 1, 1, 1), (2, SITE, day(1), 1, 0, 0, 3, 0)],
    )


def test_review_sample_size_is_five_percent_rounded_up(ask):
    users = [f"u{i}" for i in range(21)]

    def sort_by_hash(site, candidates):
        return sorted(
            candidates,
            key=lambda user: sha256(f"review-1|{site}|a|{user}".encode()).digest(),
        )

    runs = build_export(1, {"a": users * 2}), build_export(
        2, {"a": users[:20]}, site=OTHER_TENANT_SITE
    )
    assert_same_rows(
        ask("access_review_sample", SUPERSEDED, *runs),
        [
            *(
                (SITE, "a", sort_by_hash(SITE, users)[n], "acme", n + 1, 21)
                for n in (0, 1)
            ),
            (
                OTHER_TENANT_SITE,
                "a",
                sort_by_hash(OTHER_TENANT_SITE, users[:20])[0],
                "zed",
                1,
                20,
            ),
        ],
    )


def test_group_overlap_includes_similarity_of_exactly_half(ask):
    members = {
        "a": "uv",
        "B": "tuvw",
        "c": "vwx",
        "d": "q",
        "e": "qq",
        "f": "",
        "g": "",
    }
    runs = build_export(1, members, {"a": "x", "B": "xy"}), build_export(
        2, {"z": "uv"}, site=OTHER_SITE
    )
    assert_same_rows(
        ask("group_overlap", SUPERSEDED, *runs),
        [(SITE, "B", "a", 4, 2, 2, 0.5, False), (SITE, "d", "e", 1, 1, 1, 1.0, True)],
    )


def test_access_components(ask):
    runs = (
        build_export(1, {"a": "uv", "b": "wx", "c": ["y", ""], "d": [""]}),
        build_export(2, {"a": "vw"}, site=OTHER_SITE),
        build_export(3, {"a": "xy"}, site=OTHER_TENANT_SITE),
    )
    assert_same_rows(
        ask("access_components", SUPERSEDED, *runs),
        [
            (SITE, "a", "acme", "u", 3, 4),
            (SITE, "b", "acme", "u", 3, 4),
            (OTHER_SITE, "a", "acme", "u", 3, 4),
            (SITE, "c", "acme", "y", 1, 1),
            (OTHER_TENANT_SITE, "a", "zed", "x", 1, 2),
        ],
    )


def test_revocation_followup_skips_runs_whose_page_failed(ask):
    runs = (
        build_export(1, {"a": "z"}, day=1),
        build_export(2, {"a": "uv"}, day=2),
        build_export(3, {"a": ""}, day=3),
        build_export(4, {"a": "uw", "b": "v"}, {"a": "xy", "b": "yz"}, day=4),
        build_export(5, {"a": ""}, day=5),
    )
    verdicts = [
        ("u", "mistake", 1),
        ("u", "unsure", 2),
        ("v", "keep", 1),
        ("v", "mistake", 1),
        ("w", "mistake", 1),
        ("late", "mistake", 4),
        ("t", "mistake", 0),
        ("t", "keep", 1),
    ]
    reviews = [
        (n, SITE, "a", user, verdict, day(offset))
        for n, (user, verdict, offset) in enumerate(verdicts)
    ]
    assert_same_rows(
        ask("revocation_followup", *runs, membership_reviews=reviews * 2),
        [
            (SITE, "a", "u", day(1), "still_member", None, 0),
            (SITE, "a", "v", day(1), "removed", day(4), 1),
            (SITE, "a", "w", day(1), "returned", day(2), 0),
            (SITE, "a", "late", day(4), "unchecked", None, None),
        ],
    )


def test_lingering_access(ask):
    listed = ad_synced_groups("staff", "failed")
    runs = (
        build_export(1, {"staff": "uvw", "failed": "t"}, listed=listed),
        build_export(
            2,
            {"staff": "w", "by-hand": "tuvw"},
            {"by-hand": "xxy"},
            day=1,
            listed=listed,
        ),
        build_export(3, {"staff": "v", "guests": "u"}, site=OTHER_SITE, listed=listed),
        build_export(4, {"staff": "u"}, site=OTHER_TENANT_SITE, listed=listed),
    )
    assert_same_rows(
        ask("lingering_access", *runs),
        [
            (SITE, "by-hand", "u", "acme", day(1), day(1), 2),
            (OTHER_SITE, "guests", "u", "acme", day(1), day(0), 0),
        ],
    )


def test_lingering_access_with_duplicates_gaps_and_blank_ids(ask):
    listed = ad_synced_groups("staff")
    runs = (
        build_export(1, {"staff": ["u", "u", "v", "w", None]}, listed=listed),
        build_export(2, {"staff": ["v", "w", "w"]}, day=1, listed=listed),
        build_export(3, {"staff": "uuw"}, day=2, listed=listed),
        build_export(4, {"staff": ["", None]}, day=3, listed=listed),
        build_export(
            5, {"staff": "w", "a": ["u", "v", "v", ""], None: "v"}, day=4, listed=listed
        ),
    )
    assert_same_rows(
        ask("lingering_access", *runs),
        [
            (SITE, "a", "u", "acme", day(1), day(4), 0),
            (SITE, "a", "v", "acme", day(2), day(4), 0),
            (SITE, None, "v", "acme", day(2), day(4), 0),
        ],
    )


def test_lingering_access_does_not_shuffle_history_of_manually_managed_groups(
    spark, ask
):
    many_users = [f"u{i}" for i in range(2000)]
    listed = ad_synced_groups("staff")
    runs = (
        build_export(1, {"staff": "uv", "by-hand": many_users}, listed=listed),
        build_export(2, {"staff": "v", "by-hand": "u"}, day=1, listed=listed),
    )
    expected = [(SITE, "by-hand", "u", "acme", day(1), day(1), 0)]
    stages = collect_stages(
        spark, lambda: assert_same_rows(ask("lingering_access", *runs), expected)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(many_users)
