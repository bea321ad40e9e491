"""Test SimHash fingerprints, the trie join and clustering against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from siteroster.llm.hamming_trie import hamming_edges, find_near_leaf_pairs
from siteroster.llm.simhash import near_duplicates, simhash
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(codes, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(codes), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def groups(codes, edges):
    components = {code: frozenset([code]) for code in codes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def generate_clustered_codes(seed, count):
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(codes) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(codes))


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_finds_each_close_pair_once(budget):
    codes = generate_clustered_codes(budget, 400)
    paths = np.array(codes, np.uint64).view(np.int64)
    root_pair = np.array([[0], [len(codes)], [0], [len(codes)]])
    leaf_pairs = find_near_leaf_pairs(paths, root_pair, budget)
    actual = [(codes[i], codes[j]) for a, b in leaf_pairs for i, j in zip(a, b)]
    assert sorted(actual) == sorted(find_close_pairs(codes, budget))


@pytest.mark.parametrize(("budget", "codes_per_pair"), [(2, 12), (3, 1000), (0, 1000)])
def test_splitting_skewed_nodes_preserves_connected_components(
    spark, budget, codes_per_pair
):
    codes = generate_clustered_codes(10, 500)
    codes_df = spark.createDataFrame(
        [(code - (code >> 63 << 64),) for code in codes], "code long"
    )
    edge_rows = hamming_edges(codes_df.coalesce(2), budget, codes_per_pair).collect()
    edges = [(row.code % 2**64, row.hub % 2**64) for row in edge_rows]
    assert groups(codes, edges) == groups(codes, find_close_pairs(codes, budget))


def test_bit_counters_do_not_overflow():
    assert simhash(b"same " * 200_000, 3) % 2**64 == reference_simhash("same same same")


def test_near_duplicate_clusters_match_reference(spark, many_tasks):
    rng = random.Random(11)
    texts = []
    for _ in range(4):
        words = generate_text(rng, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "EDIT"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [
        *enumerate([*texts, "One", "one\x0b", "two words", "É", "é"]),
        *EDGE_CASE_ROWS,
    ]
    codes = [reference_simhash(text) for _, text in rows]
    components = groups(set(codes), find_close_pairs(set(codes), 2))
    assert max(map(len, components.values())) > 3

    sort_keys = [(n is None, n, code) for (n, _), code in zip(rows, codes)]
    expected = []
    for (doc_id, _), code in zip(rows, codes):
        _, canonical_id, canonical_code = min(
            key for key in sort_keys if key[2] in components[code]
        )
        expected.append(
            (doc_id, f"{code:016x}", canonical_id, f"{canonical_code:016x}")
        )
    assert_same_rows(near_duplicates(documents(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
