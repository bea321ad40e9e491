"""Test bucket boundaries against a brute-force search, and check batch packing invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from siteroster.llm.packing import optimal_boundaries, pack_batches
from tests.llm.corpora import documents
from tests.support import assert_same_rows


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def build_lengths_df(spark, rows):
    return documents(spark, [(doc_id, None, n) for doc_id, n in rows], "n_tokens long")


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, max_buckets):
    boundaries = optimal_boundaries(histogram, max_buckets)
    assert len(boundaries) <= max_buckets and boundaries == sorted(set(boundaries))
    shorter = sorted(histogram)[:-1]
    longest = sorted(histogram)[-1:]
    candidates = (
        subset
        for count in range(max_buckets)
        for subset in combinations(shorter, count)
    )
    min_size = min(
        padded_size(histogram, [*candidate, *longest]) for candidate in candidates
    )
    assert padded_size(histogram, boundaries) == min_size


def test_every_token_is_in_one_batch_and_batches_are_full(spark, many_tasks):
    rng = random.Random(8)
    rows = [(n, 17 if n % 3 == 0 else rng.randint(1, 150)) for n in range(600)]
    rows += [(600, 5000), (601, 64), (601, 64), (None, 9)]
    packed_rows = pack_batches(
        build_lengths_df(spark, rows), 64, buckets=4, batch_tokens=256
    ).collect()

    chunks = [
        (n, start, min(64, size - start))
        for n, size in rows
        for start in range(0, size, 64)
    ]
    assert Counter(
        (row.doc_id, row.token_start, row.n_tokens) for row in packed_rows
    ) == Counter(chunks)
    boundaries = optimal_boundaries(Counter(size for *_, size in chunks), 4)
    slots_by_bucket = defaultdict(list)
    for row in sorted(
        packed_rows, key=lambda row: (row.doc_id is not None, row.doc_id, row.piece)
    ):
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        slots_by_bucket[row.padded_length].append((row.batch_id, row.slot))
    for boundary in boundaries:
        batch_ids = sorted({batch for batch, _ in slots_by_bucket[boundary]})
        positions = [
            divmod(i, 256 // boundary) for i in range(len(slots_by_bucket[boundary]))
        ]
        expected = [(batch_ids[batch], slot) for batch, slot in positions]
        assert (
            sorted(slots_by_bucket[boundary]) == expected
            and slots_by_bucket[boundary][:-2] == expected[:-2]
        )
    batch_starts = [
        (r.doc_id is not None, r.doc_id, r.piece, r.batch_id)
        for r in packed_rows
        if not r.slot
    ]
    assert [batch_id for *_, batch_id in sorted(batch_starts)] == list(
        range(len(batch_starts))
    )


def test_documents_without_tokens_get_no_batch(spark):
    result_df = pack_batches(build_lengths_df(spark, [(1, 0), (2, None), (3, -4)]))
    assert_same_rows(result_df, [(n, 0, 0, 0, None, None, None) for n in (1, 2, 3)])
    assert pack_batches(build_lengths_df(spark, [])).isEmpty()
