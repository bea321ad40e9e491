"""Tests for the extraction rules, using hand-written sites and captures."""

import pytest
from pyspark.sql import functions as F

from siteroster import Extraction, SiteLayout
from siteroster.functions.urls import parse_page_url, extract_tenant
from siteroster.layout import (
    DEFAULT_LAYOUT,
    DETAIL_PATH,
    LISTING_PATH,
    USERS_CONTAINER_ID,
)
from siteroster.operators.captures import flag_login_redirects
from siteroster.operators.groups import grid_rows, rejected_grid_rows
from siteroster.operators.links import sort_categories, source_order
from siteroster.operators.sites import filter_to_sites, validate_site_urls
from tests.builders import (
    LOGIN_URL,
    OTHER_SITE,
    SITE,
    capture,
    detail,
    detail_page,
    frame,
    grid_row,
    listing,
    listing_page,
    site_list,
    move_users_id_to_div,
)
from tests.support import assert_same_rows

# The extract fixture replaces this placeholder in test pages with an invalid UTF-8 byte.
BAD_BYTE_PLACEHOLDER = "[bad byte]"


@pytest.fixture(params=[Extraction.lazy, Extraction.run], ids=["lazy", "run"])
def extract(request, spark):
    def run_extraction(*captures, sites=(SITE,)):
        corrupted = F.replace(
            "html", F.lit(BAD_BYTE_PLACEHOLDER), F.lit(b"\xff").cast("string")
        )
        captures_df = frame(spark, "captures", captures).withColumn("html", corrupted)
        return request.param(site_list(spark, *sites), captures_df)

    return run_extraction


def test_normalizes_and_validates_site_urls(spark):
    host = "https://acme.sharepoint.example"
    mixed_case = "https://Ac-1.sharepoint.example/sites/P_m-o/"
    valid = {
        f"{host}/sites/pmo": SITE,
        f"\t\N{NO-BREAK SPACE}{SITE}//\r\n\x1f": SITE,
        mixed_case: mixed_case,
    }
    normalized_but_invalid = [
        "http://acme.sharepoint.example/sites/pmo/",
        "https://acme.SharePoint.example/sites/pmo/",
        "https://acme.sharepointXexample/sites/pmo/",
        "https://ac_me.sharepoint.example/sites/pmo/",
        f"{host}:443/sites/pmo/",
        f"{SITE}sub/",
        f"{host}/sites/pmo?x=1/",
        f"{host}/sites/ação/",
        f"{SITE}\n/",
        f"{SITE} /",
        f"x\n{SITE}",
    ]
    invalid = {None: None, "": "/", "///": "/"} | {
        url: url for url in normalized_but_invalid
    }
    validated = validate_site_urls(site_list(spark, *valid, *invalid)).drop("entry_id")
    assert_same_rows(
        validated,
        [
            (raw, normalized, raw in valid)
            for raw, normalized in (valid | invalid).items()
        ],
    )


def test_parses_page_urls(spark):
    both_paths = DETAIL_PATH + LISTING_PATH
    expected = [
        (SITE + LISTING_PATH, "listing", SITE, None, "acme"),
        (SITE + LISTING_PATH + "?page=2", "other", None, None, "acme"),
        (SITE + DETAIL_PATH, "detail", SITE, "", "acme"),
        ("é" + DETAIL_PATH + both_paths, "detail", "é", both_paths, ""),
        ("x://A/b.c://d." + DETAIL_PATH.lower(), "other", None, None, "a/b"),
    ]
    urls = frame(spark, "url string", [row[:1] for row in expected])
    assert_same_rows(
        urls.withColumns(parse_page_url(DEFAULT_LAYOUT)).select(
            "*", extract_tenant("url")
        ),
        expected,
    )


def test_extracts_groups_users_and_categories(extract):
    page = listing_page(
        grid_row("g", "Admins", "R&D", "\N{NO-BREAK SPACE}", "03/02/2025 14:05", "more")
    )
    result = extract(
        capture(1, SITE + LISTING_PATH, page), detail(2, "g", [(" u ", " One ")], "c")
    )
    assert_same_rows(
        result.groups, [(SITE, "g", "Admins", "R&D", "", "03/02/2025 14:05", 0)]
    )
    assert_same_rows(result.users, [(SITE, "g", "Admins", "u", "One", 0, 0)])
    assert_same_rows(result.categories, [(SITE, "c", "C", "g", "Admins", 0, 0)])
    assert result.errors.isEmpty()


def test_rejected_grid_rows_leave_position_gaps_and_report_reasons(extract):
    row_without_id = grid_row("x").replace(' rowid="x"', "")
    page = listing_page(
        grid_row("short", "Short", "a", "b"),
        row_without_id,
        grid_row(""),
        grid_row(" "),
    )
    result = extract(capture(1, SITE + LISTING_PATH, page))
    assert_same_rows(result.groups.select("group_pos", "group_uid"), [(3, " ")])
    assert_same_rows(
        rejected_grid_rows(grid_rows(result.listings)).select(
            "row_pos", "cell_count", "reason"
        ),
        [(0, 4, "too_few_cells"), (1, 5, "missing_rowid"), (2, 5, "empty_rowid")],
    )


def test_deduplicates_input_but_keeps_duplicates_within_pages(extract):
    captures = [listing(1, "gg"), detail(2, "g", "uu"), detail(3, "unlisted", "x")] * 2
    users = extract(*captures, sites=(SITE, SITE + "/")).users
    assert_same_rows(
        source_order(users).select("user_uid", "group_pos", "item_pos", "source_pos"),
        [("u", 0, 0, 0), ("u", 0, 1, 1), ("u", 1, 0, 2), ("u", 1, 1, 3)],
    )


def test_uses_latest_capture_even_if_it_failed(extract):
    result = extract(
        listing(1, "abc"),
        detail(9, "a", ["old"], minute=1),
        detail(2, "a", ["new"], minute=2),
        detail(8, "b", ["untimed"], minute=None),
        detail(3, "b", ["low"]),
        detail(4, "b", ["high"]),
        detail(5, "c", ["good"]),
        capture(6, SITE + DETAIL_PATH + "c", None, minute=1),
    )
    assert_same_rows(result.users.select("user_uid"), [("new",), ("high",)])


def test_long_html_entities_do_not_drop_rows(extract):
    out_of_range_entity, padded_a = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    page = listing_page(grid_row("UID", "NAME"), grid_row("b"))
    page = page.replace("UID", padded_a).replace(
        "NAME", out_of_range_entity + padded_a + "&#0;"
    )
    groups = extract(capture(1, SITE + LISTING_PATH, page)).groups
    assert_same_rows(
        groups.select("group_uid", "group_name"),
        [("A", "\ufffdA\ufffd"), ("b", "Name")],
    )


def test_failures_produce_error_rows_without_affecting_other_pages(extract):
    page = detail_page("u", "c")
    pages = {
        "null": (None, LOGIN_URL, "missing_page"),
        "login": (page, LOGIN_URL, "login_redirect"),
        "renamed": (page.replace(USERS_CONTAINER_ID, "other"), None, "not_ready"),
        "unreadable": (
            page.replace(">U<", f">{BAD_BYTE_PLACEHOLDER}<"),
            None,
            "parse_error",
        ),
        "on-div": (move_users_id_to_div(page), None, None),
    }
    details = [
        capture(page_id, SITE + DETAIL_PATH + uid, html, final_url=final_url)
        for page_id, (uid, (html, final_url, _)) in enumerate(pages.items(), start=10)
    ]
    listings = [listing(1, [*pages, "absent"]), listing(2, [], site=OTHER_SITE)]
    result = extract(*listings, *details, sites=(SITE, OTHER_SITE, " bad ", None))

    reasons = {uid: reason for uid, (*_, reason) in pages.items() if reason}
    reasons["absent"] = "missing_page"
    assert_same_rows(
        result.errors,
        [
            (None, None, " bad ", "site", "invalid_url"),
            (None, None, None, "site", "invalid_url"),
            (OTHER_SITE, None, OTHER_SITE + LISTING_PATH, "listing", "not_ready"),
            *(
                (SITE, uid, SITE + DETAIL_PATH + uid, "detail", reason)
                for uid, reason in reasons.items()
            ),
        ],
    )
    assert result.groups.count() == 6
    assert result.users.isEmpty()
    assert_same_rows(result.categories.select("group_uid"), [("on-div",)])


def test_invalid_utf8_fails_only_the_affected_page(spark):
    captures = frame(
        spark, "captures", [listing(1, "ab"), detail(2, "a", "u"), detail(3, "b", "v")]
    )
    # Append a synthetic invalid UTF-8 byte.
    corrupted = F.concat(F.col("html").cast("binary"), F.lit(b"\xff")).cast("string")
    captures = captures.withColumn(
        "html", F.when(F.col("page_id") == 2, corrupted).otherwise(F.col("html"))
    )
    result = Extraction.run(site_list(spark, SITE), captures)
    assert_same_rows(result.users.select("user_uid"), [("v",)])
    assert_same_rows(
        result.errors.select("group_uid", "reason"), [("a", "parse_error")]
    )


def test_categories_sort_by_code_point_then_page_order(extract):
    names = ["\N{LOCK}", "a", "Área", "Z", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}", "a"]
    result = extract(
        listing(1, "g"), detail(2, "g", categories=[("c", name) for name in names])
    )
    sorted_rows = sort_categories(result.categories).orderBy("sort_pos").collect()
    assert [row.item_pos for row in sorted_rows] == [3, 1, 5, 2, 4, 0]


def test_site_filter_applies_only_if_list_is_small_enough_to_broadcast(spark):
    captures = frame(
        spark, "captures", [listing(1, "g"), listing(2, "g", site=OTHER_SITE)]
    )
    sites = site_list(spark, f" {SITE}/", None)
    assert_same_rows(filter_to_sites(captures, sites).select("page_id"), [(1,)])
    assert_same_rows(filter_to_sites(captures, sites, max_sites=1), captures)


def test_hosts_are_configurable(spark):
    layout = SiteLayout(domain="intranet.test", login_host="sso.test")
    site = "https://acme.intranet.test/sites/pmo/"
    login_redirect = capture(
        2, site + DETAIL_PATH + "g", detail_page("u"), final_url="https://sso.test/"
    )
    captures = frame(spark, "captures", [listing(1, "g", site=site), login_redirect])
    errors = Extraction.run(
        site_list(spark, site, SITE), captures, layout=layout
    ).errors
    assert_same_rows(
        errors.select("site_url", "reason"),
        [(site, "login_redirect"), (None, "invalid_url")],
    )


def test_pages_without_a_final_url_are_not_redirects(spark):
    pages = frame(spark, "pages", [(1, LOGIN_URL, "")])
    assert flag_login_redirects(pages).first().login_redirect is False
