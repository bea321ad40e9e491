"""Connected components by iterative graph contraction.

Each task merges the edges in its partition into local components. Local components that share a
node form the edges of a much smaller graph, which is contracted recursively until no node is
shared. A component of any size or diameter is thus found in a few passes, without having to fit
in a single task.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from siteroster.functions import pieces
from siteroster.scaling.joins import skew_join
from siteroster.workspace import materialize

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(pieces)

MAX_EDGES_IN_MEMORY = 500_000


def with_component(
    df: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``component_id``, an opaque identifier of each row's connected component.

    Two rows are connected if they match on ``left_cols`` or on ``right_cols``, directly or
    transitively. Rows are range-partitioned by ``left_cols`` first, so it should start with the
    columns that co-locate related rows. If ``row_count`` is given and at most
    ``edges_in_memory``, a single pass is enough; the components are the same.
    """
    endpoints = {
        "_a": _hash_node(F.to_json(F.struct(F.lit("left"), *left_cols))),
        "_b": _hash_node(F.to_json(F.struct(F.lit("right"), *right_cols))),
    }
    if row_count is not None and row_count <= edges_in_memory:
        labelled = _with_local_components(
            df.repartition(1).withColumns(endpoints), edges_in_memory
        )
        return labelled.select(*df.columns, F.col("_piece").alias("component_id"))
    edges = df.repartitionByRange(
        *dict.fromkeys([*left_cols, *right_cols])
    ).withColumns(endpoints)
    return _label_components(edges, edges_in_memory).select(*df.columns, "component_id")


def _hash_node(node: Column | str) -> Column:
    """Hash a node to a 16-byte ID. Rehashing in each pass avoids worst-case node orderings."""
    return F.substring(F.unhex(F.sha2(node, 256)), 1, 16)


def _with_local_components(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    schema = StructType([*edges.schema, StructField("_piece", BinaryType())])
    return edges.mapInArrow(
        partial(pieces.label_pieces, edges_in_memory=edges_in_memory), schema
    )


def _label_components(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    labelled = materialize(_with_local_components(edges, edges_in_memory))

    node_labels = labelled.select(
        F.explode(F.array("_a", "_b")).alias("node"), "_piece"
    ).distinct()
    node_stats = node_labels.groupBy("node").agg(
        F.min("_piece").alias("hub"), F.count("*").alias("pieces")
    )
    contracted_edges = materialize(
        skew_join(node_labels, node_stats.filter("pieces > 1"), ["node"])
        .filter("_piece != hub")
        .selectExpr("hub", "_piece as spoke")
        .distinct()
    )
    if contracted_edges.isEmpty():
        return labelled.withColumnRenamed("_piece", "component_id")

    endpoints = {"_a": _hash_node("hub"), "_b": _hash_node("spoke")}
    label_mapping = (
        _label_components(
            contracted_edges.repartitionByRange("hub", "spoke").withColumns(endpoints),
            edges_in_memory,
        )
        .select(F.explode(F.array("hub", "spoke")).alias("_piece"), "component_id")
        .distinct()
    )
    return (
        skew_join(labelled, label_mapping, ["_piece"], "left")
        .withColumn("component_id", F.coalesce("component_id", "_piece"))
        .drop("_piece")
    )
