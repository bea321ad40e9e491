"""Compressed token ID file format based on bit or byte shuffling.

Token IDs are split into fixed-size chunks; only the last chunk may be shorter. Each chunk is
transposed into planes, where a plane holds the same bit or byte of every ID in the chunk. Frequent
tokens have small IDs, so the high-order planes have few distinct values and compress well. Each
plane is stored as one Zstandard frame.

File layout:

    planes       chunk 0 from least to most significant plane, then chunk 1, and so on
    chunk index  uint64 start offset of each plane, followed by the end offset of the last plane
    documents    per document: ID (int64), validity byte (0 for a null ID), token count (int64)
    trailer      token count, document count, the ``PlaneFormat`` fields, and ``MAGIC``

All numbers are little-endian. Reading a range of IDs only decompresses the chunks that contain it.
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"PLANES01"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_OFFSET_DTYPE = np.dtype("<u8")
_TRAILER_FORMAT = "<QQBBI8s"


@dataclass(frozen=True)
class PlaneFormat:
    """Encoding parameters: bytes per ID, bits of each ID per plane, and IDs per chunk."""

    id_bytes: int = 2
    plane_bits: int = 8
    chunk_ids: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (1, 2, 3, 4)
            or self.plane_bits not in (1, 8)
            or self.chunk_ids < 1
        ):
            raise ValueError(
                "ids have 1 to 4 bytes, planes 1 or 8 bits, and chunks an id or more"
            )

    @property
    def planes(self) -> int:
        """Number of planes per chunk."""
        return 8 * self.id_bytes // self.plane_bits

    def shuffle(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of IDs into a byte array with one row per plane."""
        byte_planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        if byte_planes[self.id_bytes :].any():
            raise ValueError(
                f"the id {ids.max()} does not fit in {self.id_bytes} bytes"
            )
        if self.plane_bits == 8:
            return byte_planes[: self.id_bytes]
        bit_planes = np.unpackbits(
            byte_planes[: self.id_bytes], axis=0, bitorder="little"
        )
        return np.packbits(bit_planes, axis=1, bitorder="little")

    def unshuffle(self, planes: np.ndarray) -> np.ndarray:
        """Reconstruct a chunk's IDs from its planes.

        With bit planes, a partial chunk is padded with up to seven trailing zeros.
        """
        if self.plane_bits == 1:
            bit_planes = np.unpackbits(planes, axis=1, bitorder="little")
            planes = np.packbits(bit_planes, axis=0, bitorder="little")
        ids = np.zeros(planes.shape[1], "<u4")
        for byte_idx, plane in enumerate(planes):
            ids.view(np.uint8)[byte_idx::4] = plane
        return ids[: self.chunk_ids]


class PlaneWriter:
    """Appends documents to an open file, buffering less than one chunk of IDs between calls."""

    def __init__(self, file: BinaryIO, format: PlaneFormat):
        self._file, self._format = file, format
        self._compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        self._waiting = np.zeros(0, np.uint32)
        self._offsets = [0]
        self._documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token IDs."""
        self._documents.append(documents)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._format.chunk_ids:
            self._write_chunk()

    def finish(self) -> np.ndarray:
        """Flush the last chunk, write the index and trailer, and return all document records."""
        if len(self._waiting):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        counts = (documents["n_tokens"].sum(), len(documents))
        self._file.write(
            np.array(self._offsets, _OFFSET_DTYPE).tobytes() + documents.tobytes()
        )
        self._file.write(
            struct.pack(_TRAILER_FORMAT, *counts, *astuple(self._format), MAGIC)
        )
        return documents

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._format.chunk_ids])
        for plane in self._format.shuffle(chunk):
            frame = self._compress(plane.tobytes())
            self._file.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads an open, seekable token file and exposes ``format``, ``documents`` and ``n_ids``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file_size = file.seek(0, 2)
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer = self._bytes(max(0, file_size - trailer_size), file_size)
        if len(trailer) < trailer_size or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete file of token planes")
        self.n_ids, n_documents, *format_fields, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self.format = PlaneFormat(*format_fields)
        n_planes = -(-self.n_ids // self.format.chunk_ids) * self.format.planes
        docs_offset = file_size - trailer_size - n_documents * DOCUMENT_DTYPE.itemsize
        index_offset = docs_offset - (n_planes + 1) * _OFFSET_DTYPE.itemsize
        self._offsets = np.frombuffer(
            self._bytes(index_offset, docs_offset), _OFFSET_DTYPE
        ).tolist()
        self.documents = np.frombuffer(
            self._bytes(docs_offset, file_size - trailer_size), DOCUMENT_DTYPE
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs in ``[start, stop)``. A corrupt plane fails checksum validation."""
        start, stop = max(start, 0), min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, "<u4")
        first_chunk, offset = divmod(start, self.format.chunk_ids)
        chunk_indices = range(first_chunk, (stop - 1) // self.format.chunk_ids + 1)
        return np.concatenate([self._chunk(i) for i in chunk_indices])[offset:][
            : stop - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        n_planes = self.format.planes
        decompress = zstandard.ZstdDecompressor().decompress
        offsets = self._offsets[chunk_idx * n_planes : (chunk_idx + 1) * n_planes + 1]
        compressed = self._bytes(offsets[0], offsets[-1])
        frames = (
            compressed[a - offsets[0] : b - offsets[0]] for a, b in pairwise(offsets)
        )
        planes = np.frombuffer(b"".join(map(decompress, frames)), np.uint8)
        return self.format.unshuffle(planes.reshape(n_planes, -1))

    def _bytes(self, start: int, stop: int) -> bytes:
        self._file.seek(start)
        return self._file.read(stop - start)
