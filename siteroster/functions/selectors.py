"""HTML selectors. Each one extracts the value of a single Spark column from a page."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc

from siteroster.functions.markup import Page

# Bytes of HTML to process at a time. Copying and parsing a page takes many times its raw size.
_BATCH_BYTES = 1 << 19
# Rows or items to convert to Arrow at a time. They take far more memory as Python objects.
_CHUNK_ENTRIES = 1024


@dataclass(frozen=True)
class TableRows:
    """Select the key attribute and the text of all descendant cells of each matching row.

    A cell's text nodes are stripped individually and concatenated without a separator.
    """

    row_tag: str = "tr"
    row_id: str | None = None
    cell_tag: str = "td"
    key_attribute: str = "rowid"

    type: ClassVar = pa.list_(
        pa.struct({"row_key": pa.string(), "cells": pa.list_(pa.string())})
    )

    def __call__(self, page: Page) -> list[tuple[str | None, list[str]]]:
        return list(self.entries(page))

    def entries(self, page: Page) -> Iterator[tuple[str | None, list[str]]]:
        """Yield ``(row_key, cells)`` for each matching row."""
        return (
            (
                page.attribute(row, self.key_attribute),
                [
                    "".join(map(str.strip, page.texts(cell)))
                    for cell in page.descendants(row, self.cell_tag)
                ],
            )
            for row in page.find(self.row_tag, self.row_id)
        )


@dataclass(frozen=True)
class ContainerItems:
    """Select the value and label of each item in the first matching container.

    Items without a value attribute are skipped. Values and labels are stripped of leading and
    trailing whitespace; internal whitespace is preserved.
    """

    container_tag: str = "td"
    container_id: str | None = None
    item_tag: str = "option"
    value_attribute: str = "value"

    type: ClassVar = pa.list_(
        pa.struct({"item_value": pa.string(), "item_label": pa.string()})
    )

    def __call__(self, page: Page) -> list[tuple[str, str]]:
        return list(self.entries(page))

    def entries(self, page: Page) -> Iterator[tuple[str, str]]:
        """Yield ``(item_value, item_label)`` for each item."""
        return (
            (value.strip(), "".join(page.texts(item)).strip())
            for container in islice(page.find(self.container_tag, self.container_id), 1)
            for item in page.descendants(container, self.item_tag)
            if (value := page.attribute(item, self.value_attribute)) is not None
        )


@dataclass(frozen=True)
class HasElement:
    """Check whether any element, regardless of tag, has exactly this id."""

    element_id: str

    type: ClassVar = pa.bool_()

    def __call__(self, page: Page) -> bool:
        return next(page.with_id(self.element_id), None) is not None


@dataclass(frozen=True)
class ElementIds:
    """Select the distinct element ids of a page."""

    type: ClassVar = pa.list_(pa.string())

    def __call__(self, page: Page) -> list[str]:
        return list(dict.fromkeys(page.ids()))


Selector = TableRows | ContainerItems | HasElement | ElementIds


def select_from_batches(
    batches: Iterator[pa.RecordBatch],
    selectors: Mapping[str, Selector],
    newest_by: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's binary ``html`` column with the selector columns and ``parse_failed``.

    Identical pages in a batch are parsed only once, since they compress so well that a single
    input split can contain a very large number of them. HTML is copied and parsed in chunks, so
    the memory overhead is independent of the batch size.
    """
    for batch in batches:
        passthrough = batch.drop_columns("html")
        for page_batch in _batch_pages(_distinct_pages(batch, newest_by)):
            extracted = _apply_selectors(
                [source for source, _ in page_batch], selectors
            )
            exploded = (
                (source, i, row)
                for i, (source, rows) in enumerate(page_batch)
                for row in rows
            )
            for chunk in _batch_pages(exploded):
                _, page_indices, row_indices = map(list, zip(*chunk, strict=True))
                columns = (
                    passthrough.take(row_indices).columns
                    + extracted.take(page_indices).flatten()
                )
                yield pa.record_batch(
                    columns, passthrough.column_names + extracted.type.names
                )


def _distinct_pages(
    batch: pa.RecordBatch, newest_by: Sequence[str]
) -> Iterator[tuple[bytes | None, list[int]]]:
    """Yield each distinct page and its row indices, using only the latest rows if ``newest_by``."""
    html = batch["html"]
    row_indices = pc.sort_indices(html)
    if newest_by:
        row_indices = row_indices.filter(
            pc.is_in(row_indices, _latest_row_indices(batch, newest_by))
        )
    for source, group in groupby(
        row_indices.to_pylist(), lambda row: html[row].as_py()
    ):
        yield source, list(group)


def _batch_pages(pages: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group ``(html, ...)`` tuples into batches of about ``_BATCH_BYTES`` of HTML."""
    buffer, num_bytes = [], 0
    for page in pages:
        buffer.append(page)
        num_bytes += len(page[0] or b"")
        if num_bytes >= _BATCH_BYTES:
            yield buffer
            buffer, num_bytes = [], 0
    if buffer:
        yield buffer


def _apply_selectors(
    sources: Sequence[bytes | None], selectors: Mapping[str, Selector]
) -> pa.StructArray:
    """Apply all selectors to each page. Pages that cannot be decoded get null values."""
    pages, parse_failed = zip(*map(_parse_page, sources), strict=True)
    columns = [_evaluate_selector(pages, selector) for selector in selectors.values()]
    return pa.StructArray.from_arrays(
        [*columns, pa.array(parse_failed)], [*selectors, "parse_failed"]
    )


def _parse_page(source: bytes | None) -> tuple[Page | None, bool]:
    """Return the parsed page (None if missing or undecodable) and whether decoding failed."""
    try:
        return None if source is None else Page(source), False
    except UnicodeDecodeError:
        return None, True


def _evaluate_selector(pages: Sequence[Page | None], selector: Selector) -> pa.Array:
    """Evaluate one selector on each page, returning null for missing pages."""
    if not isinstance(selector, TableRows | ContainerItems):
        return pa.array([page and selector(page) for page in pages], selector.type)
    chunks, buffer, offsets = [], [], [0]
    for page in pages:
        for entry in selector.entries(page) if page else ():
            buffer.append(entry)
            if len(buffer) == _CHUNK_ENTRIES:
                chunks.append(pa.array(buffer, selector.type.value_type))
                buffer = []
        offsets.append(len(chunks) * _CHUNK_ENTRIES + len(buffer))
    entries = pa.concat_arrays([*chunks, pa.array(buffer, selector.type.value_type)])
    null_mask = pa.array([page is None for page in pages])
    return pa.ListArray.from_arrays(offsets, entries, selector.type, mask=null_mask)


def _latest_row_indices(batch: pa.RecordBatch, columns: Sequence[str]) -> pa.Array:
    """Return the latest row's index per key, grouping by ``columns[0]``, ordering by the rest."""
    sorted_indices = pc.sort_indices(batch, [(name, "descending") for name in columns])
    keys = batch[columns[0]].take(sorted_indices)
    return sorted_indices.take(pc.index_in(pc.unique(keys), keys))
