"""Pages grow with site size, so peak parsing memory must stay close to the size of the page."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa
import pytest

from siteroster.functions.markup import Page
from siteroster.functions.selectors import (
    HasElement,
    Selector,
    TableRows,
    select_from_batches,
)
from siteroster.operators.captures import content_selectors
from tests.builders import detail_page


def measure_peak_memory(action: Callable[[], object]) -> tuple[object, int]:
    """Run `action` and return its result and peak Python memory usage in bytes."""
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def build_page_batch(*pages: bytes | None) -> pa.RecordBatch:
    return pa.record_batch(
        {"page_id": range(len(pages)), "html": pa.array(pages, pa.binary())}
    )


def select(batch: pa.RecordBatch, selector: Selector) -> pa.Table:
    results = select_from_batches(iter([batch]), {"value": selector}, ())
    return pa.Table.from_batches(results).sort_by("page_id")


def test_long_page_tags_and_text_are_not_retained_as_strings():
    source = (
        "<tr><td class=name>Project team</td></tr>" * 10_000
        + "<tr id=r rowid=g><td>last"
    )
    rows, peak_bytes = measure_peak_memory(lambda: TableRows(row_id="r")(Page(source)))
    assert rows == [("g", ["last"])]
    assert peak_bytes < 4 * len(source)


def test_single_non_bmp_character_does_not_inflate_memory_usage():
    batch = build_page_batch(f"<p>{'text ' * 1_000_000}🔒<p id=last>".encode())
    actual, peak_bytes = measure_peak_memory(lambda: select(batch, HasElement("last")))
    assert actual["value"].to_pylist() == [True]
    assert peak_bytes < 1.5 * batch.nbytes


# The invalid UTF-8 suffixes are synthetic test data.
@pytest.mark.parametrize("ending", [b"<!-- \xff -->", b"\xf0\x9f\x94", b"\xed\xa0\x80"])
def test_invalid_utf8_fails_parsing_even_outside_selected_content(ending):
    page = f"<tr id=r><td>{'🔒' * 50_000}</tr>".encode()
    actual = select(build_page_batch(page, page + ending), TableRows())
    assert actual["value"].to_pylist() == [
        [{"row_key": None, "cells": ["🔒" * 50_000]}],
        None,
    ]
    assert actual["parse_failed"].to_pylist() == [False, True]


def test_id_lookup_does_not_retain_all_row_ids():
    source = (
        "<tr id=row><td>R&amp;D</td></tr>" * 10_000
        + "last<!-- last --><p id='l&#97;st'>"
    )
    page = Page(source)
    actual, peak_bytes = measure_peak_memory(
        lambda: [HasElement(name)(page) for name in ("row", "last", "ro", "")]
    )
    assert actual == [True, True, False, False]
    assert peak_bytes < len(source) / 10


def test_long_page_is_not_copied_into_new_arrow_arrays():
    page = b"<p id=a>".ljust(2_000_000)
    batch = build_page_batch(page, None, page, b"")
    baseline_bytes = pa.total_allocated_bytes()
    actual = {}
    peak_bytes = 0
    for result in select_from_batches(
        iter([batch]), {"value": HasElement("a")}, ["page_id"]
    ):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        actual |= {row["page_id"]: row["value"] for row in result.to_pylist()}
    assert actual == {0: True, 1: None, 2: True, 3: False}
    assert peak_bytes < len(page) / 10


def test_long_list_is_not_fully_materialized_as_python_objects():
    users = [f"u{i}" for i in range(20_000)]
    batch = build_page_batch(
        detail_page(users).encode(), None, detail_page(["a"]).encode(), b""
    )
    actual, peak_bytes = measure_peak_memory(
        lambda: select(batch, content_selectors()["users"])
    )
    items = [{"item_value": uid, "item_label": uid.upper()} for uid in [*users, "a"]]
    assert actual["value"].to_pylist() == [items[:-1], None, items[-1:], []]
    assert peak_bytes < 3 * batch.nbytes
