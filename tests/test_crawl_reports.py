"""Tests for the crawl reports, using small sets of captures and hand-computed results."""

from siteroster.layout import DETAIL_PATH, LISTING_PATH
from tests.builders import LOGIN_URL, OTHER_SITE, SITE, at, capture, detail, listing
from tests.support import assert_same_rows

MINUTES_PER_DAY = 1440
THIRD_SITE = "https://zed.sharepoint.example/sites/x/"
SITES = list(enumerate([SITE, f" {SITE}/", OTHER_SITE, THIRD_SITE, "no site"]))


def detail_url(uid: str, site: str = SITE) -> str:
    return site + DETAIL_PATH + uid


def test_site_extraction_summary(ask):
    captures = [
        listing(1, "aabb", minute=5),
        detail(2, "a", "uv", "c", minute=7),
        capture(3, detail_url("b"), "", minute=9),
        listing(4, "a", None, OTHER_SITE),
        detail(5, "a", minute=None, site=OTHER_SITE),
    ]
    assert_same_rows(
        ask("site_extraction_summary", sites=SITES, captures=captures),
        [
            (SITE, "partial", 4, 4, 2, 2, at(5), at(7)),
            (OTHER_SITE, "complete", 1, 0, 0, 0, None, None),
            (THIRD_SITE, "failed", 0, 0, 0, 0, None, None),
        ],
    )


def test_recapture_queue_excludes_page_exactly_fourteen_days_old(ask):
    captures = [
        capture(1, "the newest capture", "", minute=14 * MINUTES_PER_DAY),
        listing(2, "abbcde", minute=0),
        detail(3, "a", minute=0),
        detail(4, "b", minute=-1),
        detail(5, "c", minute=None),
        capture(6, detail_url("e"), "", 3, LOGIN_URL),
        listing(7, [], 4, OTHER_SITE),
    ]
    assert_same_rows(
        ask("recapture_queue", sites=SITES, captures=captures),
        [
            (OTHER_SITE + LISTING_PATH, "acme", "listing", "not_ready", at(4), 1),
            (detail_url("c"), "acme", "detail", "stale", None, 2),
            (detail_url("d"), "acme", "detail", "missing_page", None, 3),
            (detail_url("b"), "acme", "detail", "stale", at(-1), 4),
            (detail_url("e"), "acme", "detail", "login_redirect", at(3), 5),
            (THIRD_SITE + LISTING_PATH, "zed", "listing", "missing_page", None, 1),
        ],
    )


def test_unrequested_captures(ask):
    unknown_site_url = SITE.upper() + LISTING_PATH
    captures = [
        listing(1, "a"),
        detail(2, "a"),
        *[capture(3, detail_url("A"), "é")] * 2,
        capture(4, detail_url("A"), None),
        capture(5, detail_url("a", OTHER_SITE), "abc"),
        capture(6, unknown_site_url, ""),
        capture(7, SITE, "x"),
    ]
    assert_same_rows(
        ask("unrequested_captures", sites=SITES, captures=captures),
        [
            (detail_url("A"), "unlisted_group", 2, 2),
            (detail_url("a", OTHER_SITE), "listing_failed", 1, 3),
            (unknown_site_url, "unknown_site", 1, 0),
            (SITE, "other_page", 1, 1),
        ],
    )


def test_login_outages(ask):
    def login_redirect(page_id, uid, minute):
        return capture(page_id, detail_url(uid), None, minute, LOGIN_URL)

    captures = [
        login_redirect(9, "a", 1),
        login_redirect(8, "a", 2),
        *[login_redirect(1, "b", 3)] * 2,
        detail(2, "a", minute=3),
        login_redirect(3, "a", 3),
        login_redirect(4, "a", None),
        capture(5, SITE, "", minute=4),
        listing(6, "a", 2, OTHER_SITE),
    ]
    assert_same_rows(
        ask("login_outages", captures=captures),
        [(SITE, 9, at(1), at(3), 3, 2, at(3)), (SITE, 3, at(3), at(3), 1, 1, None)],
    )


def test_selector_drift(ask):
    not_ready_html = (
        '<p id="menu"><p id="wait"><p id="wait"><p id=""><!-- <p id="decoy"> -->'
    )
    captures = [
        capture(1, detail_url("a"), not_ready_html, 5),
        capture(2, detail_url("a", OTHER_SITE), not_ready_html, None),
        capture(
            3, detail_url("b"), detail(0, "b")[2] + '<p id="menu"><p id="Wait">', 1
        ),
        capture(4, detail_url("c"), not_ready_html, 0, LOGIN_URL),
        capture(5, SITE + LISTING_PATH, '<p id="wait">', None),
    ]
    assert_same_rows(
        ask("selector_drift", captures=captures * 2),
        [
            ("detail", "menu", 2, 1, 2, at(5)),
            ("detail", "wait", 2, 0, 2, at(5)),
            ("listing", "wait", 1, 0, 1, None),
        ],
    )


def test_last_good_users(ask):
    captures = [
        listing(1, "ab"),
        detail(2, "a", "u"),
        detail(3, "b", "v"),
        capture(4, detail_url("b"), None),
        listing(5, "a", site=OTHER_SITE),
        detail(6, "a", "w", site=OTHER_SITE),
        listing(7, [], 1, OTHER_SITE),
    ]
    assert_same_rows(
        ask("last_good_users", sites=SITES, captures=captures),
        [
            (SITE, "a", "A", "u", "U", 0, 0, 2, False),
            (SITE, "b", "B", "v", "V", 1, 0, 3, True),
            (OTHER_SITE, "a", "A", "w", "W", 0, 0, 6, True),
        ],
    )


def test_users_as_of_cutoff_is_inclusive(ask):
    captures = [
        listing(1, "a", minute=0),
        detail(2, "a", "u", minute=0),
        detail(3, "a", "x", minute=None),
        capture(4, detail_url("a"), None, 7 * MINUTES_PER_DAY),
        detail(5, "a", "v", minute=7 * MINUTES_PER_DAY + 1),
        detail(6, "a", "w", minute=14 * MINUTES_PER_DAY + 1),
    ]
    assert_same_rows(
        ask("users_as_of", sites=SITES, captures=captures),
        [
            (at(0), SITE, "a", "A", "u", "U", 0, 0),
            (at(14 * MINUTES_PER_DAY), SITE, "a", "A", "v", "V", 0, 0),
        ],
    )


def test_capture_member_changes(ask):
    captures = [
        detail(9, "a", "uv", minute=1),
        capture(8, detail_url("a"), "", 2),
        detail(1, "a", ["v", ("u", "renamed"), ""], minute=3),
        detail(2, "a", "vww", minute=3),
        detail(3, "a", "x", minute=None),
    ]
    assert_same_rows(
        ask("capture_member_changes", captures=captures * 2),
        [
            (2, "w", SITE, "a", "added", at(3), 1),
            (2, "u", SITE, "a", "removed", at(3), 1),
        ],
    )


def test_delivered_reports_list_every_failed_group(ask):
    captures = [listing(1, "bab"), detail(2, "a", "u")]
    records = ask("deliver_pooled_sheets", sites=SITES[:3], captures=captures)
    header = ["Stage", "Group UID", "Group Name", "URL", "Reason"]
    assert_same_rows(
        records.filter("sheet = 'Failures'").drop("sheet"),
        [
            (SITE, 0, header),
            *(
                (SITE, n, ["detail", "b", "B", detail_url("b"), "missing_page"])
                for n in (1, 2)
            ),
            (OTHER_SITE, 0, header),
            (
                OTHER_SITE,
                1,
                ["listing", "", "", OTHER_SITE + LISTING_PATH, "missing_page"],
            ),
        ],
    )
    assert_same_rows(
        records.filter("sheet != 'Failures'").groupBy("site_url", "sheet").count(),
        [(SITE, "Users", 2), (SITE, "Groups", 4), (SITE, "Categories", 1)],
    )
