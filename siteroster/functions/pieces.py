"""Executor-side helpers for computing connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def label_pieces(
    batches: Iterator[pa.RecordBatch], edges_in_memory: int
) -> Iterator[pa.RecordBatch]:
    """Label edges ``_a, _b`` with ``_piece``, the minimum connected node within each chunk."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= edges_in_memory:
            yield from _label_components(pa.Table.from_batches(buffer)).to_batches()
            buffer, num_edges = [], 0
    if num_edges:
        yield from _label_components(pa.Table.from_batches(buffer)).to_batches()


def _label_components(edges: pa.Table) -> pa.Table:
    nodes = pc.unique(pa.chunked_array(edges["_a"].chunks + edges["_b"].chunks)).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("_a", "_b"))
    roots = union_components(np.arange(len(nodes)), a, b)
    return edges.append_column("_piece", nodes.take(roots[a]))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a copy of ``roots``, each node's minimum connected node, with edges ``a, b`` added."""
    roots = roots.copy()
    while not np.array_equal(roots[a], roots[b]):
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
