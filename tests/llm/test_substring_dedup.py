"""Test suffix arrays against a naive sort, and substring deduplication against an index of all windows."""

import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from siteroster.llm import substring_dedup
from siteroster.llm.substring_dedup import remove_duplicate_substrings
from siteroster.llm.suffix_array import suffix_array
from siteroster.llm.tables import read_table
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, to_multiset, executed_plan


def reference_substring_dedup(rows, length):
    docs = [
        (n, math.inf if n is None else n, (text or "").encode()) for n, text in rows
    ]
    first_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for i in range(len(data) - length + 1):
            first_rank_by_window.setdefault(data[i : i + length], rank)
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first_rank_by_window[data[i : i + length]] < rank:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@given(
    st.binary(max_size=60) | st.text("ab", max_size=80).map(str.encode),
    st.integers(1, 3),
)
def test_suffixes_are_sorted(text, repeats):
    text *= repeats
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize(
    ("length", "max_uses", "max_pieces"),
    [(50, 128, 2048), (50, 3, 2), (50, 0, 0), (7, 20, 5), (2, 128, 1)],
)
def test_removes_exactly_the_duplicate_windows(spark, length, max_uses, max_pieces):
    rng = random.Random(13)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 300)
    texts = [
        original,
        original,
        original.replace("kalo", "é🙂"),
        original[:49],
        original[5:55],
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage[rng.randrange(60) :]} {generate_text(rng, 9)}"
        for _ in range(30)
    ]
    texts += [
        "spam " * rng.randint(5, 300) + "ham" * rng.randint(0, 40) for _ in range(12)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(8)]
    texts += [
        original[100:125],
        original[125:150],
        generate_text(rng, 20) * 3,
        LONG_TEXT[9000:9500],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length, max_uses, max_pieces
    )
    assert_same_rows(result_df, reference_substring_dedup(rows, length))


def test_high_frequency_passage_is_deduplicated_with_bounded_suffix_arrays(
    spark, monkeypatch
):
    def size_checked_suffix_array(text):
        assert len(text) < 20_000
        return suffix_array(text)

    rng = random.Random(17)
    passage = generate_text(rng, 20)[:55]
    rows = [
        (n, f"{generate_text(rng, 9)}{passage}{generate_text(rng, 9)}")
        for n in range(1000)
    ]
    expected = list(reference_substring_dedup(rows, 50))
    monkeypatch.setattr(substring_dedup, "suffix_array", size_checked_suffix_array)
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), max_pieces=64), expected
    )

    monkeypatch.setattr(substring_dedup, "suffix_array", lambda text: range(len(text)))
    unsorted_result_df = remove_duplicate_substrings(documents(spark, rows), max_uses=0)
    assert (to_multiset(expected) - to_multiset(unsorted_result_df)).total() > 200


def test_sample_documents_match_reference_with_single_scan(spark, data_root):
    docs_df = read_table(spark, str(data_root / "sf0.001"), "documents")
    result_df = remove_duplicate_substrings(docs_df)
    assert_same_rows(
        result_df,
        reference_substring_dedup(docs_df.select("doc_id", "text").collect(), 50),
    )
    assert executed_plan(result_df).count("FileScan") == 1


def test_handles_null_text_and_empty_input(spark):
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, [(1, None)])), [(1, 0, [], b"")]
    )
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_handles_very_long_periodic_texts(spark):
    rows = [(1, "word " * 300_000), (2, "new" + "word " * 400_000), (3, "word " * 9)]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)).selectExpr(
            "doc_id", "removed", "length(kept)"
        ),
        [(1, [], 1_500_000), (2, [(3, 2_000_003)], 3), (3, [], 45)],
    )
