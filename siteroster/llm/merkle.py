"""Merkle fingerprints: equal roots identify identical texts, and differing branches locate edits.

The leaves are the SHA-256 hashes of a text's newline-separated paragraphs. Sections use
content-defined chunking: they end at an empty line, and also after about one paragraph in eight,
selected by its hash. Texts without empty lines are thus still split into sections, and inserting a
paragraph does not shift later boundaries.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteroster.llm.columns import let, or_empty, pack_row, unpack_row

# Domain separation: each level has its own hash prefix, so no text can pass as an internal node.
_PARAGRAPH, _SECTION, _ROOT = "P", "S", "R"
_EMPTY_PARAGRAPH_HASH = hashlib.sha256(_PARAGRAPH.encode()).hexdigest()
_SECTION_BOUNDARY_THRESHOLD = "2"


def compute_fingerprints(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id, root, sections`` for every row, without a shuffle; see ``merkle_tree``.

    Null and empty texts are both treated as a single empty paragraph. Duplicate rows and null ids
    are fingerprinted like any other row, and empty input returns no rows.
    """
    trees = documents.select(pack_row(carry), merkle_tree(F.col("text")).alias("tree"))
    return unpack_row(trees.select("row", "tree.*"), "root", "sections")


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of ``root`` and ``sections``.

    Each section has a ``hash``, a ``start`` (the zero-based index of its first paragraph) and
    ``leaves``.
    """
    leaves = F.transform(
        F.split(or_empty(text), "\n"), lambda line: _node_hash(_PARAGRAPH, line)
    )
    return let(
        let(leaves, _build_sections),
        lambda sections: F.struct(
            _node_hash(_ROOT, F.array_join(sections["hash"], ",")).alias("root"),
            sections.alias("sections"),
        ),
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return 1 for equal roots, else the Dice coefficient of the distinct non-empty paragraphs."""
    left_leaves, right_leaves = (
        F.array_except(
            F.flatten(side["sections"]["leaves"]), F.array(F.lit(_EMPTY_PARAGRAPH_HASH))
        )
        for side in (tree, other)
    )
    dice = F.try_divide(
        2 * F.size(F.array_intersect(left_leaves, right_leaves)),
        F.size(left_leaves) + F.size(right_leaves),
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(F.zeroifnull(dice))


def first_difference(tree: Column, other: Column) -> Column:
    """Return the index of the first paragraph where two trees differ, or null if they are equal."""

    def find_paragraph_index(index: Column) -> Column:
        left = F.get(tree["sections"], index)
        right = F.get(other["sections"], index)
        offset = _first_mismatch_index(left["leaves"], right["leaves"])
        return F.coalesce(left["start"], right["start"]) + F.zeroifnull(offset)

    section_index = _first_mismatch_index(
        tree["sections"]["hash"], other["sections"]["hash"]
    )
    return F.when(
        tree["root"] != other["root"], let(section_index, find_paragraph_index)
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``compute_fingerprints`` results, returning ``doc_id, change, paragraph_no``.

    At each level, only nodes missing from the other version are expanded. ``change`` is "removed"
    for a paragraph found only in the old text and "added" for one found only in the new text;
    ``paragraph_no`` is its index in that text. A document that appears in only one input, or has a
    null id, is removed or added in full. Paragraphs that only moved are not reported. Identical
    paragraphs and duplicate rows are matched in order of occurrence, and the unmatched ones are
    reported. Empty inputs return no rows.
    """
    level_expanders = (
        lambda nodes: nodes.selectExpr(
            "doc_id", "root as hash", "0 as start", "sections"
        ),
        lambda nodes: nodes.select("doc_id", F.inline("sections")),
        _explode_paragraphs,
    )
    occurrence = F.row_number().over(
        Window.partitionBy("doc_id", "hash").orderBy("start")
    )
    join_keys = ["doc_id", "hash", "occurrence"]
    for expand_level in level_expanders:
        old_nodes, new_nodes = (
            expand_level(nodes).withColumn(join_keys[-1], occurrence)
            for nodes in (before, after)
        )
        before, after = old_nodes.join(new_nodes, join_keys, "anti"), new_nodes.join(
            old_nodes, join_keys, "anti"
        )
    removed_df = before.selectExpr(
        "doc_id", "'removed' as change", "start as paragraph_no"
    )
    return removed_df.union(after.selectExpr("doc_id", "'added'", "start"))


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    leaves = sections.select(
        "doc_id", "start", F.posexplode("leaves").alias("at", "hash")
    )
    return leaves.selectExpr("doc_id", "hash", "start + at as start")


def _node_hash(level_prefix: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level_prefix), content), 256)


def _is_section_boundary(leaf: Column) -> Column:
    return (leaf == _EMPTY_PARAGRAPH_HASH) | (leaf < _SECTION_BOUNDARY_THRESHOLD)


def _build_sections(leaves: Column) -> Column:
    # Splitting one joined string takes linear time; slicing the array for each section would not.
    delimited_leaves = F.transform(
        leaves,
        lambda leaf: F.concat(
            leaf, F.when(_is_section_boundary(leaf), ";").otherwise(",")
        ),
    )
    contents = F.split(F.rtrim(F.array_join(delimited_leaves, ""), F.lit(",;")), ";")
    starts = F.filter(
        F.sequence(F.lit(0), F.size(leaves) - 1),
        lambda i: (i == 0) | _is_section_boundary(F.get(leaves, i - 1)),
    )
    return F.zip_with(
        contents,
        starts,
        lambda content, start: F.struct(
            _node_hash(_SECTION, content).alias("hash"),
            start.alias("start"),
            F.split(content, ",").alias("leaves"),
        ),
    )


def _first_mismatch_index(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(is_equal, False) - 1).cast("int")
