"""NumPy helpers for executor-side processing and for serializing arrays across shuffles."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two parallel arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each totaling less than ``limit`` excluding its last element."""
    starts = run_start_indices((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def pack_arrays(
    key_column: str, keys: np.ndarray, fields: Mapping[str, np.ndarray]
) -> pa.Table:
    """Build one row per run of equal keys, holding that run's slice of each array as raw bytes.

    Shuffling one row per element would cost several times the size of the element itself.
    """
    starts = run_start_indices(keys)
    columns = {
        field: pa.array(
            [chunk.tobytes() for chunk in np.split(values, starts)[1:]], pa.binary()
        )
        for field, values in fields.items()
    }
    return pa.table({key_column: keys[starts].astype(np.int32), **columns})


def unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a binary column produced by ``pack_arrays`` into a single array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
