"""Tests for parsing a single HTML page. The malformed markup is synthetic test data."""

import time
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteroster.functions.markup import Page
from siteroster.functions.selectors import (
    ContainerItems,
    ElementIds,
    HasElement,
    TableRows,
)
from siteroster.functions.text import WHITE_SPACE
from siteroster.operators.captures import content_selectors
from tests.builders import detail_page, grid_row, listing_page

ROW_SELECTOR = TableRows(row_id="r")
ITEM_SELECTOR = ContainerItems(container_id="c")


@pytest.mark.parametrize(
    ("content", "text"),
    [
        ("<a>Team</a> <b>Leads</b>", "TeamLeads"),
        ("a < b", "a < b"),
        ("1 <2 <", "1 <2 <"),
        ("A <!-- x --> B<script>y<td></script><style>z</style>", "AB"),
        ("&nbsp;R&amp;D&#x20;&#233;&#160;", "R&D é"),
        ("&amp;lt;", "&lt;"),
        ("one<br>two<img src=x>", "onetwo"),
        ("x </p> y", "xy"),
        ('<a title="1 > 0">it\'s</a>', "it's"),
        ("<![CDATA[x]]>y<?z?><!>", "y"),
        ("", ""),
    ],
)
def test_extracts_cell_text(content, text):
    assert ROW_SELECTOR(Page(f"<tr id=r><td>{content}</td></tr>")) == [(None, [text])]


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        ("<TR ID='r' RowID=G><TD>a</TD></TR>", [("G", ["a"])]),
        ("<tr id=R><td>a", []),
        ("<div id=r><td>a", []),
        ('<tr data-id=r title="id=r"><td>a', []),
        ('<tr data-rowid=x rowid=" a&amp;b " id="&#114;">', [(" a&b ", [])]),
        ("<tr id=r rowid><th>h<td>a<th>h<td>b", [("", ["a", "b"])]),
        ("<tr id=r><td><b>a<td>b<tr><td>c", [(None, ["a", "b"])]),
        ("<li><table><tr id=r><td>a<li>b<td>c", [(None, ["ab", "c"])]),
        ("<table><tr id=r><td>a</table>outside", [(None, ["a"])]),
        ("<tr id=r><td>a<table><tr><td>b</table>c<td>d", [(None, ["abc", "b", "d"])]),
        ("<tr id=r><td><table><tr id=r><td>b", [(None, ["b", "b"]), (None, ["b"])]),
        ('<tr id=r><td>a<td class="cut > short', [(None, ["a"])]),
        ("<tr id=r><td>a<!-- cut <td>b", [(None, ["a"])]),
        ("<!-- <tr id=r> --><SCRIPT>'<tr id=r>'</script >", []),
    ],
)
def test_extracts_table_rows(html, rows):
    assert ROW_SELECTOR(Page(html)) == rows


@pytest.mark.parametrize(
    ("html", "items"),
    [
        ('<td id=c><option value=" 1 "> a  <b>b</b> </option>', [("1", "a  b")]),
        ('<td id=c><option>x<option value="">y<option value>z', [("", "y"), ("", "z")]),
        (
            "<td id=c><select><option value=1>a<option value=1>a</select>x",
            [("1", "a")] * 2,
        ),
        (
            "<td id=c><option value=1>a<optgroup><option value=2>b</optgroup>x",
            [("1", "a"), ("2", "b")],
        ),
        ("<td id=c><option value=1>a</td><td id=c><option value=2>b", [("1", "a")]),
        ("<div id=c><option value=1>a</div><td id=c><option value=2>b", [("2", "b")]),
        ("<td id=c><table><tr><td>x<tr><td><option value=1>a", [("1", "a")]),
        ("<td id=c><td><option value=1>a", []),
        (
            '<td id=c><option value="?a=1&copy=2&amp;b">a<!-- x --> b',
            [("?a=1&copy=2&b", "a b")],
        ),
    ],
)
def test_extracts_container_items(html, items):
    assert ITEM_SELECTOR(Page(html)) == items


def test_ids_match_only_in_element_attributes():
    page = Page(
        '<script id=a>"<p id=b>"</script><!--<p id=c>--> id=d <br ID=e id=f><p id=""></p id=g>'
    )
    assert ElementIds()(page) == ["a", "e"]
    assert [HasElement(name)(page) for name in "eEb"] == [True, False, False]


def test_whitespace_constant_matches_python_strip():
    assert list(WHITE_SPACE) == [
        chr(code) for code in range(0x110000) if not chr(code).strip()
    ]


@pytest.mark.parametrize(
    "piece", ["<p>x</q>", "<a b='", "<!--", "<script>", "<", "<td><b>", "<a ="]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    ROW_SELECTOR(Page("<tr id=r><td>" + piece * 100_000))
    assert time.process_time() - start_time < 10


texts = st.text(st.characters(exclude_categories=["Cs"]), max_size=12)


@given(st.lists(st.tuples(texts, texts, texts)), st.lists(st.tuples(texts, texts)))
def test_rendered_records_round_trip(groups, users):
    selectors = content_selectors()
    rows = selectors["grid_rows"](
        Page(listing_page(*(grid_row(*group) for group in groups)))
    )
    assert rows == [
        (uid, ["", name.strip(), description.strip()])
        for uid, name, description in groups
    ]
    items = selectors["users"](Page(detail_page(users, ["other"])))
    assert items == [(uid.strip(), name.strip()) for uid, name in users]


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def all(self, tag):
        return [
            node for node in self.walk() if isinstance(node, Node) and node.tag == tag
        ]

    def pieces(self):
        return [node for node in self.walk() if isinstance(node, str)]

    def cell_text(self):
        return "".join(text.strip() for text in self.pieces())


class ReferenceTree(HTMLParser):
    """Slow reference parser that applies the same rules using the stdlib tokenizer and a full tree."""

    ENDS = {
        "td": ({"td", "th"}, {"table", "tr"}),
        "th": ({"td", "th"}, {"table", "tr"}),
        "tr": ({"tr", "td", "th"}, {"table"}),
        "option": ({"option"}, {"select", "table"}),
    }

    def __init__(self, html):
        super().__init__()
        self.path = [Node("", {})]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        auto_closed_tags, scope_boundaries = self.ENDS.get(tag, ((), ()))
        for depth, node in reversed(list(enumerate(self.path))):
            if node.tag in scope_boundaries:
                break
            if node.tag in auto_closed_tags:
                del self.path[depth:]
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(node)
        if tag != "br":
            self.path.append(node)

    def handle_endtag(self, tag):
        if depths := [depth for depth, node in enumerate(self.path) if node.tag == tag]:
            del self.path[depths[-1] :]
        self.path[-1].children.append(None)

    def handle_comment(self, data):
        self.path[-1].children.append(None)

    def handle_data(self, data):
        children = self.path[-1].children
        previous_text = (
            children.pop() if children and isinstance(children[-1], str) else ""
        )
        children.append(previous_text + data)


FRAGMENTS = [
    "<table>",
    "</table>",
    "<tr id=r>",
    "<TR rowid='&lt;1' ID=\"r\">",
    "<tr>",
    "</tr>",
    "<td>",
    "<td id=c>",
    "</TD>",
    "<th>",
    "<select>",
    "</select>",
    "<option>",
    "<option value>",
    "<br>",
    '<option title=">" value=" v ">',
    "</option>",
    "<b>",
    "</b>",
    "<!-- <td> -->",
    " x ",
    "y",
    "<script>'<td>'</script>",
    " < ",
    "&nbsp;",
    "&amp;",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_matches_reference_parser_on_malformed_html(html):
    root = ReferenceTree(html.replace("'<td>'", "")).path[0]
    assert ROW_SELECTOR(Page(html)) == [
        (row.attributes.get("rowid"), [td.cell_text() for td in row.all("td")])
        for row in root.all("tr")
        if row.attributes.get("id") == "r"
    ]
    assert ITEM_SELECTOR(Page(html)) == [
        (option.attributes["value"].strip(), "".join(option.pieces()).strip())
        for cell in [td for td in root.all("td") if td.attributes.get("id") == "c"][:1]
        for option in cell.all("option")
        if "value" in option.attributes
    ]
