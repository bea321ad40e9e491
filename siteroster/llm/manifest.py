"""Compute a dataset's Merkle root and a short inclusion proof (witness) for each row.

Rows are hashed into leaves, each partition of the dataset has a tree over its leaves, and a
top-level tree combines the partitions. A tree's nodes are numbered and split into aligned blocks,
each a complete subtree except the last. A task appends a block to a ``MerkleAccumulator``, which
yields the witnesses up to the block's root. The block roots are then processed in the same way, and
their witnesses extend those of their descendants. No task holds more than one block at a time,
regardless of partition size.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from siteroster.llm.columns import pack_row, row_schema_with, unpack_row
from siteroster.llm.witnesses import MerkleAccumulator
from siteroster.scaling.joins import skew_join, repartition_without_coalescing
from siteroster.scaling.ordering import with_position
from siteroster.workspace import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_NODES = 4096

_WITNESS_SCHEMA = (
    "part struct<name string>, position long, digest string, "
    "witness array<struct<left string, right string>>, top string"
)


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    part_by: str = "lang",
    fan_out: int = 8,
    block_nodes: int = BLOCK_NODES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id, position, leaf, witness, subroot, root`` for every row.

    Rows are partitioned by ``part_by`` and sorted by id; ``position`` is the zero-based index
    within the partition. Each group of ``fan_out`` nodes is hashed into a parent, including a
    trailing group of one, until only the partition's ``subroot`` remains. The subroots, sorted
    bytewise by partition name with nulls first, are combined into ``root`` in the same way.
    ``witness`` holds the ``left`` and ``right`` sibling digests at each level, which
    :func:`root_from_witness` uses to recompute the root from the leaf. A task processes at most
    ``block_nodes`` nodes at a time; this setting does not affect the result.

    Null and empty fields hash differently, and texts are never truncated. Duplicate rows each get a
    leaf; null ids sort first, and ties are broken by leaf hash. Empty input has no root and returns
    no rows.
    """
    return _manifest_from_leaves(
        _build_leaves(documents, leaf_hash(fields), part_by, carry),
        fan_out,
        block_nodes,
    )


def extend_manifest(
    manifest: DataFrame,
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    part_by: str = "lang",
    fan_out: int = 8,
    block_nodes: int = BLOCK_NODES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``documents`` to a manifest without rereading the existing texts.

    ``manifest`` must include the ``part_by`` column, as the result does, and its leaves must be
    hashed from the same ``fields``. The result equals :func:`build_manifest` on the combined rows,
    wherever the new ids sort. A row that is already present gets a second leaf, and either input
    may be empty. To delete rows, filter them out of ``manifest`` first.
    """
    carry = [part_by, *carry]
    existing_leaves = _build_leaves(manifest, F.col("leaf"), part_by, carry)
    new_leaves = _build_leaves(documents, leaf_hash(fields), part_by, carry)
    return _manifest_from_leaves(
        existing_leaves.unionByName(new_leaves), fan_out, block_nodes
    )


def verify_documents(
    documents: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return ``doc_id, verified``: whether each exact row is in the dataset with this ``root``.

    Only the root has to be trusted, since a forged manifest cannot reproduce it. The documents may
    be any subset of the dataset, and duplicate rows get the same result.
    """
    valid_proofs = manifest.where(
        root_from_witness(F.col("leaf"), F.col("witness")) == root
    )
    verified_leaves = valid_proofs.select(
        "leaf", F.lit(True).alias("verified")
    ).distinct()
    document_leaves = documents.select("doc_id", leaf_hash(fields).alias("leaf"))
    joined_df = skew_join(document_leaves, verified_leaves, ["leaf"], "left")
    return joined_df.select("doc_id", F.isnotnull("verified").alias("verified"))


def leaf_hash(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as ``BYTES:VALUE`` (``-`` if null)."""

    def encode_field(field: Column | str) -> Column:
        value = (F.col(f"`{field}`") if isinstance(field, str) else field).cast(
            "string"
        )
        byte_length = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(byte_length, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def root_from_witness(leaf: Column, witness: Column) -> Column:
    """Recompute the Merkle root from a leaf and its witness."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, siblings: F.sha2(
            F.concat(siblings["left"], node, siblings["right"]), 256
        ),
    )


def concat_sibling_digests(witness: Column) -> Column:
    """Concatenate all digests in a witness, level by level and from left to right."""
    by_level = F.transform(
        witness, lambda siblings: F.concat(siblings["left"], siblings["right"])
    )
    return F.array_join(by_level, "")


def _build_leaves(
    df: DataFrame, digest: Column, part_by: str, carry: Sequence[str]
) -> DataFrame:
    part_name = F.col(f"`{part_by}`").cast("string")
    return df.select(pack_row(carry), _part_key(part_name), digest.alias("digest"))


def _manifest_from_leaves(
    leaves: DataFrame, fan_out: int, block_nodes: int
) -> DataFrame:
    """Build the manifest from leaves with columns ``row, part, digest``."""
    if not 2 <= fan_out <= block_nodes:
        raise ValueError("a run has at least two nodes, and a block at least one run")
    height = 1
    while fan_out ** (height + 1) <= block_nodes:
        height += 1

    indexed_leaves = with_position(
        stage(leaves), "position", ["part"], ["row.doc_id", "digest"]
    )
    entries, subroots = _build_tree(indexed_leaves, fan_out, height)

    part_nodes = subroots.select(
        F.col("part").alias("row"), _part_key(F.lit("")), "digest"
    )
    top_tree, _ = _build_tree(
        with_position(part_nodes, "position", [], ["row.name"]), fan_out, height
    )
    part_witnesses = top_tree.selectExpr(
        "row as part", "witness as further", "top as root"
    )
    entries = entries.withColumnsRenamed({"digest": "leaf", "top": "subroot"})
    manifest = skew_join(entries, part_witnesses, ["part"]).withColumn(
        "witness", _extended_witness()
    )
    return unpack_row(manifest, "position", "leaf", "witness", "subroot", "root")


def _extended_witness() -> Column:
    return F.concat("witness", "further")


def _part_key(name: Column) -> Column:
    """Wrap a partition name in a struct to make it a null-safe join key."""
    return F.struct(name.alias("name")).alias("part")


def _build_tree(
    nodes: DataFrame, fan_out: int, height: int
) -> tuple[DataFrame, DataFrame]:
    """Build one Merkle tree per partition from nodes with columns ``row, part, position, digest``.

    Returns the nodes with their ``witness`` up to the partition root (``top``), and a DataFrame of
    each partition's root ``digest``. Each recursive pass builds ``height`` levels.
    """
    block_size = fan_out**height
    block_id = F.call_function("div", F.col("position"), F.lit(block_size)).alias(
        "block"
    )
    blocks = repartition_without_coalescing(
        nodes.select("*", block_id), ["part", "block"]
    ).groupBy("part", "block")
    schema = row_schema_with(nodes, _WITNESS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    block_witnesses = stage(
        blocks.applyInArrow(
            lambda block: _append_witnesses(block, fan_out, height, arrow_schema),
            schema,
        )
    )
    block_roots = block_witnesses.where(F.col("position") % block_size == 0).select(
        F.struct(block_id).alias("row"),
        "part",
        block_id.alias("position"),
        F.col("top").alias("digest"),
    )
    if block_roots.where("position > 0").isEmpty():
        return block_witnesses, block_roots
    upper_witnesses, part_roots = _build_tree(block_roots, fan_out, height)
    upper_witnesses = upper_witnesses.selectExpr(
        "part", "position as block", "witness as further", "top"
    )
    joined_df = (
        block_witnesses.select("*", block_id)
        .drop("top")
        .join(upper_witnesses, ["part", "block"])
    )
    return (
        joined_df.withColumn("witness", _extended_witness()).select(
            block_witnesses.columns
        ),
        part_roots,
    )


def _append_witnesses(
    block: pa.Table, fan_out: int, height: int, schema: pa.Schema
) -> pa.Table:
    nodes = block.sort_by("position")
    accumulator = MerkleAccumulator(fan_out)
    witnesses = [accumulator.append(digest) for digest in nodes["digest"].to_pylist()]
    # A partial first block is the whole tree. A later partial block must match its siblings' height.
    block_root = accumulator.close(height if nodes["position"][0].as_py() else 0)
    input_columns = {name: nodes[name] for name in nodes.column_names}
    return pa.table(
        input_columns
        | {"witness": witnesses, "top": pa.repeat(block_root, nodes.num_rows)},
        schema,
    )
