"""Small random tables with many ties, nulls, duplicates, boundary values and unusual strings.

All data is synthetic, including the corrupt files and malformed lines.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from siteroster.layout import DETAIL_PATH, GRID_ROW_ID, LISTING_PATH
from tests.builders import (
    LOGIN_URL,
    START_TIME,
    detail_page,
    grid_row,
    listing_page,
    move_users_id_to_div,
)

SKEWED_SITE = "https://velmorra.sharepoint.example/sites/central/"
SITES = [
    *[SKEWED_SITE] * 3,
    "https://velmorra.sharepoint.example/sites/Central/",
    "https://VELMORRA.sharepoint.example/sites/central/",
    "https://all.sharepoint.example/sites/_layouts/",
    f"https://b-2.sharepoint.example/sites/{'long' * 80}/",
]
INVALID_SITES = ["", "ftp://nodot/", "http://b-2.sharepoint.example/sites/plain/"]
GROUPS = [
    "b0000000-0000-4000-8000-000000000001",
    "b0000000-0000-4000-8000-000000000002",
    " ",
    "{a b&c%20}",
    "g",
    "G",
    "\N{LOCK}",
]
USERS = ["", *"abcdefgh", "A", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}", "\N{LOCK}"]
CATEGORIES = ["", "c0000000-1", "c0000000-2", "c0000000-3", "x", "y", "\N{LOCK}", "Ｚ"]
TEXTS = [
    "",
    "Z",
    "a",
    "Área",
    "Ｚ",
    "\N{LOCK}",
    "NULL",
    "#1",
    "a < b & c",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\rcr",
    "in  side",
    '"',
]
NAMES = [
    "José Silva",
    "JOSE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE} SILVA ",
    "Jose Silva",
    "",
    " ",
    "ΟΔΟΣ Ν",
    "οδος ν",
    "İki",
    "iki",
    "Silva José",
]
SYNC_TIMES = [
    "",
    "Never",
    "31/01/2025 23:59",
    "30/01/2025 00:00",
    "29/01/2025 12:00",
    "02/03/2025 08:00",
    "29/02/2025 10:00",
    "01/02/2025 24:00",
    "1/02/2025 10:00",
    "01/02/2025 10:00\n",
]
FETCH_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 45, tzinfo=UTC),
    *(
        START_TIME + timedelta(days=days, minutes=minutes, microseconds=micros)
        for days in (0, 7, 14)
        for minutes, micros in (
            (-30, 0),
            (0, 0),
            (0, 1),
            (29, 999_999),
            (30, 0),
            (60, 1),
        )
    ),
]
SAVE_TIMES = [
    datetime(2025, month, 1, tzinfo=UTC) - timedelta(microseconds=micros)
    for month in (1, 2, 3)
    for micros in (0, 1)
]
SNAPSHOT_NAMES = [
    "out",
    "out",
    "out_1",
    "out_2",
    "out_4",
    "out_0",
    "out_01",
    "Out_1",
    "out_" + "9" * 30,
]


class EdgeCaseTables(random.Random):
    """Generate random rows for every table from a single seed."""

    def tables(self) -> dict[str, list[tuple]]:
        captures = [
            self._capture(page_id) for page_id in self.sample(range(-50, 900), 260)
        ]
        captures += self.choices(captures, k=20) + captures[:1] * 30
        site_urls = [
            *SITES[:-2],
            *INVALID_SITES,
            None,
            f"\t{SITES[-1]}//\N{IDEOGRAPHIC SPACE}",
        ]
        menu = '<nav><ul><li><a href=" /a%20b ">x <b>y</b></a><li><a>z</a><ul></ul></ul></nav>'
        return {
            "sites": list(enumerate(site_urls)),
            "captures": captures,
            "membership_reviews": EdgeCaseTables(0)._reviews(),
            "capture_feed": [(line_id, self._line()) for line_id in range(60)],
            "pages": [
                (1, "same", menu * 2),
                (2, "same", menu[:40]),
                (3, None, None),
                (4, "x", ""),
            ],
            **self._files(),
            **self._archive(),
        }

    def _some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def _text(self) -> str | None:
        return self.choice([None, *TEXTS]) if self.random() < 0.4 else "usual"

    def _listing(self) -> str:
        rows = [
            grid_row(uid, *self.choices(TEXTS, k=4))
            for uid in self._some([*GROUPS, ""], 9)
        ]
        malformed = [
            grid_row("short", "a", "b"),
            f"<TR ID={GRID_ROW_ID}><td>1<td>2<td>3<td>4<td>5",
        ]
        return listing_page(*self._some(malformed, 2), *rows)

    def _detail(self) -> str:
        users = [(uid, self.choice(NAMES)) for uid in self._some(USERS, 7)]
        page = detail_page(
            users, [(uid, self.choice(TEXTS)) for uid in self._some(CATEGORIES, 4)]
        )
        return self.choice(
            [page, page, page, page, detail_page("ab", "x"), move_users_id_to_div(page)]
        )

    def _capture(self, page_id: int) -> tuple:
        site = self.choice([*SITES, INVALID_SITES[0]])
        monitored_page = detail_page(self.choice(["ab", "ba", "ab", "abc"]))
        url, html = self.choices(
            [
                (site + LISTING_PATH, self._listing()),
                (
                    site + DETAIL_PATH + self.choice([*GROUPS, "", LISTING_PATH]),
                    self._detail(),
                ),
                (SKEWED_SITE + DETAIL_PATH + "g", monitored_page),
                (site + LISTING_PATH + "?page=2", self._listing()),
            ],
            weights=[4, 10, 5, 1],
        )[0]
        if self.random() < 0.12:
            html = self.choice([None, "", '<div id="spinner"><p id="">Loading'])
        final_url = self.choices([url, None, LOGIN_URL], weights=[8, 3, 1])[0]
        received_at = START_TIME + timedelta(
            days=self.choice([2, 9, 23]), microseconds=self.choice([-1, 0])
        )
        return page_id, url, html, final_url, self.choice(FETCH_TIMES), received_at

    def _line(self) -> str:
        page_id, url, html, final_url, fetched_at, _ = self._capture(self.randrange(5))
        iso_time = fetched_at and f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
        record = dict(
            page_id=page_id,
            url=url,
            html=html,
            final_url=final_url,
            fetched_at=iso_time,
        )
        malformed = [
            "",
            "[1]",
            json.dumps(record)[:-1],
            json.dumps(record | {"page_id": "1"}),
        ]
        return self.choice(malformed) if self.random() < 0.2 else json.dumps(record)

    def _files(self) -> dict[str, list[tuple]]:
        files, manifest = [], []
        for file_id in range(90):
            _, url, html, final_url, fetched_at, _ = self._capture(file_id)
            encoding = self.choices(
                ["utf-8", "utf-8-sig", "utf-16"], weights=[7, 2, 1]
            )[0]
            if self.random() < 0.9:
                files.append((f"{file_id}.html", (html or "").encode(encoding)))
            num_copies = self.choice([0, 1, 1, 1, 1, 2])
            manifest += [(f"{file_id}.html", url, final_url, fetched_at)] * num_copies
        return {"capture_files": files, "capture_manifest": manifest}

    def _archive(self) -> dict[str, list[tuple]]:
        tables = {
            f"export_{name}": [] for name in ("runs", "groups", "users", "categories")
        }
        for run_id in self.sample(range(-5, 200), 45):
            site = self.choice(SITES + INVALID_SITES)
            if self.random() < 0.9:
                run = (
                    run_id,
                    site,
                    self.choice(SNAPSHOT_NAMES),
                    self.choice(SAVE_TIMES),
                )
                tables["export_runs"].append(run)
            for name, rows in self._sheets().items():
                for row_no, row in enumerate(rows if self.random() < 0.9 else []):
                    row_site = site if self.random() < 0.97 else self.choice(SITES)
                    tables[name].append((run_id, row_no, row_site, *row))
        return tables

    def _reviews(self) -> list[tuple]:
        verdicts = [*["mistake"] * 4, "keep", "Mistake", "", None]
        times = [FETCH_TIMES[1], *SAVE_TIMES]
        column_values = (SITES + INVALID_SITES, GROUPS, [None, *USERS], verdicts, times)
        reviews = [
            (review_id, *map(self.choice, column_values)) for review_id in range(900)
        ]
        return reviews + reviews[:40]

    def _sheets(self) -> dict[str, list[tuple]]:
        feeds = [None, "", "DIR\\a", "DIR\\a", "dir\\a"]
        groups = [
            (
                uid,
                self._text(),
                self._text(),
                self.choice(feeds),
                self.choice([None, *SYNC_TIMES]),
            )
            for uid in self._some(GROUPS, 10)
        ]
        users = [
            (
                group,
                self._text(),
                uid,
                self.choice([None, *NAMES]) if self.random() < 0.02 else uid,
            )
            for group in GROUPS
            for uid in USERS[: self.randint(0, 10)] + self._some([None, *USERS], 2)
        ]
        categories = [
            (uid, self._text(), group, self._text())
            for group in GROUPS
            for uid in self._some([None, *CATEGORIES], 5)
        ]
        return {
            "export_groups": groups,
            "export_users": users,
            "export_categories": categories,
        }
