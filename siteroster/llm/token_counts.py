"""Token counts per document and per field or section.

Tokenizing sections separately would give incorrect counts because tokens can span section
boundaries. Instead, each document is tokenized once and its tokens are attributed to sections by
character offset.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.llm.columns import or_empty, pack_row, row_schema_with, unpack_row
from siteroster.llm.tokenizer import Tokenizer

# Each rule takes a token's character overlap with the sections it spans and returns the index of
# the section to attribute it to.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray], int]] = {
    "first": lambda overlaps: 0,
    "last": lambda overlaps: len(overlaps) - 1,
    "majority": np.argmax,
}

_METRIC_COLUMNS = (
    "section_no",
    "start",
    "stop",
    "n_tokens",
    "crossing_tokens",
    "doc_tokens",
)
_DOCUMENTS_PER_BATCH = 1000


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id, n_tokens`` per row without a shuffle. Null and empty texts have 0 tokens."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (len(tokenizer.encode(text.as_py())) for text in batch["text"])
            yield pa.record_batch(
                {"row": batch["row"], "n_tokens": pa.array(counts, pa.int64())}
            )

    rows = documents.select(
        pack_row(carry), F.make_valid_utf8(or_empty()).alias("text")
    )
    return unpack_row(
        rows.mapInArrow(count_batch_tokens, row_schema_with(rows, "n_tokens long")),
        "n_tokens",
    )


def split_paragraphs(column: str = "text") -> Column:
    """Split a text column into one section per paragraph, including its trailing newlines."""
    paragraphs = F.regexp_extract_all(or_empty(column), F.lit(r"[^\n]+\n*|\n+"), 0)
    return F.transform(paragraphs, lambda paragraph: _build_section(column, paragraph))


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column, appending ``separator`` to every section but the last."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    parts = (
        F.concat(or_empty(name), F.lit(suffix))
        for name, suffix in zip(columns, suffixes)
    )
    return F.array(*map(_build_section, columns, parts))


def attribute_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sections: Column,
    rule: str = "majority",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Attribute each document's tokens to its sections without a shuffle.

    ``sections`` is an array of ``name, text`` structs whose texts concatenate to the full document;
    build it with ``split_paragraphs`` or ``fields``. The result has one row per section with
    ``doc_id``, ``section`` (the name), ``section_no``, ``start`` and ``stop`` (in code points),
    ``n_tokens``, ``crossing_tokens`` (how many of those span a boundary) and ``doc_tokens``. A
    document's ``n_tokens`` always sum to ``doc_tokens``.

    A token that spans a boundary is attributed to exactly one section according to ``rule``: the
    "first" or "last" section it overlaps, or the one containing the "majority" of its characters,
    with ties going to the earlier section.

    Null texts are treated as empty, and a document with no sections gets one unnamed section with
    zero tokens. Duplicate rows and rows with null IDs are counted normally. Empty input produces
    empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    default_sections = F.array(_build_section(None, F.lit("")))
    with_sections = documents.select(pack_row(carry), sections.alias("given"))
    resolved_sections = F.when(F.size("given") > 0, F.col("given")).otherwise(
        default_sections
    )
    rows = with_sections.select(
        "row",
        resolved_sections["name"].alias("names"),
        F.transform(
            resolved_sections["text"], lambda text: F.make_valid_utf8(or_empty(text))
        ).alias("texts"),
    )
    metrics_schema = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    attribute_fn = partial(
        _attribute_batches, tokenizer=tokenizer, choose=ATTRIBUTION_RULES[rule]
    )
    section_counts = rows.mapInArrow(
        attribute_fn, row_schema_with(rows, f"section string, {metrics_schema}")
    )
    return unpack_row(section_counts, "section", *_METRIC_COLUMNS)


def _build_section(name: str | None, text: Column) -> Column:
    return F.struct(F.lit(name).cast("string").alias("name"), text.alias("text"))


def _attribute_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    choose: Callable[[np.ndarray], int],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
            chunk = batch.slice(offset, _DOCUMENTS_PER_BATCH)
            doc_metrics = [
                _attribute_document(parts, tokenizer, choose)
                for parts in chunk["texts"].to_pylist()
            ]
            doc_idx = np.repeat(
                np.arange(len(doc_metrics)),
                [metrics.shape[1] for metrics in doc_metrics],
            )
            columns = {
                "row": chunk["row"].take(doc_idx),
                "section": chunk["names"].flatten(),
            }
            yield pa.record_batch(
                columns | dict(zip(_METRIC_COLUMNS, np.hstack(doc_metrics)))
            )


def _attribute_document(
    parts: list[str], tokenizer: Tokenizer, choose: Callable[[np.ndarray], int]
) -> np.ndarray:
    """Return a document's metrics: one row per ``_METRIC_COLUMNS`` entry, one column per section."""
    token_starts, token_stops = tokenizer.spans("".join(parts))
    boundaries = np.cumsum([0, *map(len, parts)])
    starts, stops = boundaries[:-1], boundaries[1:]
    section_idx = np.searchsorted(stops, token_starts, "right")
    last_section_idx = np.searchsorted(stops, token_stops, "left")
    crossing_tokens = np.flatnonzero(section_idx != last_section_idx)
    for token in crossing_tokens:
        section_bounds = boundaries[section_idx[token] : last_section_idx[token] + 2]
        section_idx[token] += choose(
            np.diff(section_bounds.clip(token_starts[token], token_stops[token]))
        )
    return np.stack(
        [
            np.arange(len(parts)),
            starts,
            stops,
            np.bincount(section_idx, minlength=len(parts)),
            np.bincount(section_idx[crossing_tokens], minlength=len(parts)),
            np.full(len(parts), len(section_idx)),
        ]
    )
