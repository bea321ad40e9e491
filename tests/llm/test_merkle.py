"""Test Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
import random
from itertools import zip_longest

from pyspark.sql import functions as F

from siteroster.llm import merkle
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, executed_plan


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_tree(text):
    sections, at_boundary = [], True
    for line_number, line in enumerate((text or "").split("\n")):
        if at_boundary:
            sections.append((line_number, []))
        sections[-1][1].append(leaf := sha256(f"P{line}"))
        at_boundary = not line or leaf[0] in "01"
    nodes = [
        (sha256("S" + ",".join(leaves)), start, leaves) for start, leaves in sections
    ]
    return sha256("R" + ",".join(node[0] for node in nodes)), nodes


def compare_trees(spark, pairs, compare_fn):
    trees_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(merkle.merkle_tree(F.col(name)).alias(name) for name in "ab")
    )
    return [
        row[0] for row in trees_df.select(compare_fn(F.col("a"), F.col("b"))).collect()
    ]


def test_edge_case_fingerprints_match_reference_without_shuffle_or_udf(spark):
    result_df = merkle.compute_fingerprints(
        documents(spark, EDGE_CASE_ROWS), carry=["root"]
    )
    assert_same_rows(
        result_df, [(doc_id, *reference_tree(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert not any(
        operator in executed_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    assert merkle.compute_fingerprints(documents(spark, [])).isEmpty()


def test_first_difference_returns_first_mismatched_line(spark):
    rng = random.Random(1)
    lines = ["", *(f"line {number}" for number in range(12))]
    pairs = []
    for _ in range(300):
        prefix = rng.choices(lines, k=rng.randint(0, 12))
        pairs.append(
            tuple(
                "\n".join(prefix + rng.choices(lines, k=rng.randint(0, 2)))
                for _ in "ab"
            )
        )

    def reference_first_difference(a, b):
        line_pairs = enumerate(zip_longest(a.split("\n"), b.split("\n")))
        return next((line_number for line_number, (x, y) in line_pairs if x != y), None)

    assert compare_trees(spark, pairs, merkle.first_difference) == [
        reference_first_difference(*pair) for pair in pairs
    ]


def test_similarity_is_fraction_of_shared_paragraphs(spark):
    pairs = [
        ("a\nb\nc\nd", "a\nb\nx\ny"),
        ("a\n\nb", "c\n\nd"),
        (None, ""),
        ("", "\n"),
        ("a", "a"),
    ]
    assert compare_trees(spark, pairs, merkle.likeness) == [0.5, 0.0, 1.0, 0.0, 1.0]


def test_locate_edits_reports_added_and_removed_paragraphs(spark):
    edited_text = LONG_TEXT.replace("line 70 of", "new\nline 70 of").replace(
        "line 5000 ", "changed "
    )
    before_df = documents(spark, [(1, LONG_TEXT), (2, "same"), (3, "gone\ntoo")])
    after_df = documents(spark, [(1, edited_text), (2, "same"), (4, None)])
    assert_same_rows(
        merkle.locate_edits(
            merkle.compute_fingerprints(before_df),
            merkle.compute_fingerprints(after_df),
        ),
        [
            (1, "added", 70),
            (1, "removed", 5000),
            (1, "added", 5001),
            (3, "removed", 0),
            (3, "removed", 1),
            (4, "added", 0),
        ],
    )


def test_locate_edits_handles_duplicate_paragraphs_null_ids_and_empty_input(spark):
    before = [(1, "a\nb\nb"), (2, "c\n\n"), (3, "twice"), (3, "twice"), (None, "no id")]
    after = [(1, "a\nb"), (2, "c\n\n\n\n"), (3, "twice"), (None, "no id")]
    old_df, new_df, empty_df = (
        merkle.compute_fingerprints(documents(spark, rows))
        for rows in (before, after, [])
    )
    assert_same_rows(
        merkle.locate_edits(old_df, new_df),
        [(1, "removed", 2), (2, "added", 3), (2, "added", 4), (3, "removed", 0)]
        + [(None, "removed", 0), (None, "added", 0)],
    )
    assert merkle.locate_edits(empty_df, empty_df).isEmpty()
