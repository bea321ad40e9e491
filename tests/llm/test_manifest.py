"""Test the manifest against a reference Merkle tree built level by level, using synthetic rows."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteroster.llm.manifest import (
    build_manifest,
    extend_manifest,
    root_from_witness,
    leaf_hash,
    verify_documents,
)
from siteroster.llm.witnesses import MerkleAccumulator
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

METADATA_SCHEMA = "lang string, source string, n_chars long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes, fan_out):
    witnesses, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for witness, position in zip(witnesses, positions, strict=True):
            group_start = position - position % fan_out
            left = nodes[group_start:position]
            right = nodes[position + 1 : group_start + fan_out]
            witness.append(("".join(left), "".join(right)))
        nodes = [digest(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
        positions = [position // fan_out for position in positions]
    return nodes[0], witnesses


def reference_manifest(rows, fan_out):
    partitions = defaultdict(list)
    for row in rows:
        partitions[row[2]].append(
            (row[0] is not None, row[0] or 0, reference_leaf(*row), row[0])
        )
    languages = sorted(
        partitions, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    sorted_partitions = [
        sorted(partitions[lang], key=lambda entry: entry[:3]) for lang in languages
    ]
    subtrees = [
        reference_tree([entry[2] for entry in entries], fan_out)
        for entries in sorted_partitions
    ]
    root, subroot_witnesses = reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for entries, (subroot, witnesses), subroot_witness in zip(
        sorted_partitions, subtrees, subroot_witnesses, strict=True
    ):
        for position, (*_, leaf, doc_id) in enumerate(entries):
            yield doc_id, position, leaf, witnesses[
                position
            ] + subroot_witness, subroot, root


def corpus(sizes):
    rng = random.Random(5)
    languages = [language for language, size in sizes.items() for _ in range(size)]
    id_lang_pairs = zip(
        rng.sample(range(-400, 400), len(languages)), languages, strict=True
    )
    return [
        (n, generate_text(rng, 5), lang, rng.choice(["é", "", None]), n)
        for n, lang in id_lang_pairs
    ]


@given(st.integers(1, 150), st.integers(2, 8))
def test_accumulator_root_and_witnesses_match_reference(num_leaves, fan_out):
    leaves = [digest(str(n)) for n in range(num_leaves)]
    tree = MerkleAccumulator(fan_out)
    witnesses = [tree.append(leaf) for leaf in leaves]
    assert (tree.close(), witnesses) == reference_tree(leaves, fan_out)


def test_witness_grows_when_ancestor_subtree_completes():
    tree = MerkleAccumulator(2)
    witness, lengths = tree.append("a"), []
    for node in "bcdefgh":
        tree.append(node)
        lengths.append(len(witness))
    assert lengths == [1, 1, 2, 2, 2, 2, 3]
    assert witness[:2] == [("", "b"), ("", digest("c", "d"))]


@pytest.mark.parametrize(("fan_out", "block_nodes"), [(8, 4096), (8, 8), (3, 10)])
def test_manifest_matches_reference_for_any_block_size(
    spark, many_tasks, fan_out, block_nodes
):
    sizes = {"en": 82, "": 65, "Z": 64, "é": 10, "\uffff": 9, "🙂": 8} | dict.fromkeys(
        "abcd", 1
    )
    rows = corpus(sizes) + [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    manifest_df = build_manifest(
        documents(spark, rows, METADATA_SCHEMA),
        fan_out=fan_out,
        block_nodes=block_nodes,
    )
    result_df = manifest_df.withColumn(
        "folded", root_from_witness(F.col("leaf"), F.col("witness"))
    )
    assert_same_rows(
        result_df, [(*entry, entry[-1]) for entry in reference_manifest(rows, fan_out)]
    )


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    leaf = digest("1:7", "-", "0:", "2:-1", "2:é")
    single_row_df = documents(spark, [(7, "é", "", None, -1)], METADATA_SCHEMA)
    manifest_df = build_manifest(single_row_df, carry=["root", "key"])
    assert_same_rows(manifest_df, [(7, "clash", 0, leaf, [], leaf, leaf)])
    assert build_manifest(documents(spark, [], METADATA_SCHEMA)).isEmpty()


def test_extend_manifest_applies_inserts_and_deletes_without_original_texts(spark):
    rows = corpus({"en": 30, "": 9}) + [
        (*row, None, None, None) for row in EDGE_CASE_ROWS
    ]
    existing_rows = rows[::2]
    new_rows = [*rows[1::2], rows[0], (900, "text", "new", None, 4)]
    deleted_row = (901, "text", "gone", None, 4)
    manifest_df = build_manifest(
        documents(spark, [*existing_rows, deleted_row], METADATA_SCHEMA), carry=["lang"]
    )
    remaining_df = manifest_df.filter("lang is distinct from 'gone'")
    extended_df = extend_manifest(
        remaining_df, documents(spark, new_rows, METADATA_SCHEMA)
    )
    assert extended_df.columns == manifest_df.columns
    assert_same_rows(
        extended_df.drop("lang"), reference_manifest(existing_rows + new_rows, 8)
    )


def test_only_unchanged_rows_are_verified_even_with_a_forged_manifest(spark):
    rows = [(n, f"text {n}", "ab"[n % 2], "", 6) for n in range(20)]
    manifest_df = build_manifest(documents(spark, rows + rows[:1], METADATA_SCHEMA))
    # These rows are deliberately tampered with.
    tampered_rows = [
        (1, "Text 1", "b", "", 6),
        (2, "text 2", "a", None, 6),
        (None, *rows[3][1:]),
    ]
    docs_df = documents(
        spark, [rows[0], rows[0], rows[19], *tampered_rows], METADATA_SCHEMA
    )
    forged_df = docs_df.select("doc_id", leaf_hash().alias("leaf")).join(
        manifest_df.drop("leaf"), "doc_id"
    )
    assert_same_rows(
        verify_documents(
            docs_df, manifest_df.unionByName(forged_df), manifest_df.first().root
        ),
        [(0, True), (0, True), (19, True), (1, False), (2, False), (None, False)],
    )
