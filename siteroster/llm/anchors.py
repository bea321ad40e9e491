"""Partition text windows across suffix arrays so that identical windows are co-located.

A window's anchor is its minimizer: the minimum hash over its substrings of a fixed, shorter length.
Identical windows share an anchor, as do most adjacent windows. A window whose anchor occurs in no
other document cannot be a duplicate and is pruned. The rest are routed to their anchor's home
section, the section where it first occurs, which keeps a duplicated passage in a few long segments.
Anchors that are too frequent are not assigned a home section.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from siteroster.llm.arrays import (
    enumerate_counts,
    pack_arrays,
    run_start_indices,
    unpack_array,
)
from siteroster.llm.blocks import doc_ids, texts

OCCURRENCES_SCHEMA = (
    "bucket int, block int, keys binary, sections binary, uses binary, shared binary"
)
HOME_SECTIONS_SCHEMA = "block int, anchors binary, homes binary"
UNSHARED, FREQUENT = -2, -1
MAX_OCCURRENCES = 254

_SECTION_BYTES = 1024
_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BlockText:
    """A block's texts, concatenated in a deterministic order. Null ids sort last."""

    rows: pa.Table
    data: bytes
    borders: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> Self:
        """Unpack a block and concatenate its texts."""
        rank = doc_ids(block).fill_null(np.iinfo(np.int64).max)
        rows = block.append_column("rank", rank)
        rows = rows.sort_by([("rank", "ascending"), ("packed", "ascending")])
        contents = list(texts(rows))
        return cls(
            rows,
            b"".join(contents),
            np.cumsum([0, *map(len, contents)]),
            rows["rank"].to_numpy(),
        )

    @classmethod
    def of_pieces(cls, segments: pa.Table) -> Self:
        """Concatenate the segments' ``content``, treating each as a document with its ``rank``."""
        contents = segments["content"].to_pylist()
        offsets = np.cumsum([0, *map(len, contents)])
        return cls(segments, b"".join(contents), offsets, segments["rank"].to_numpy())

    def document_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the row index for each byte offset into ``data``."""
        return np.searchsorted(self.borders, offsets, "right") - 1


@dataclass(frozen=True)
class Anchors:
    """Computes anchors for windows of ``length`` bytes, hash-partitioned into ``buckets``."""

    length: int
    buckets: int
    max_uses: int

    @property
    def width(self) -> int:
        """The default anchor width: about half the window length."""
        return 1 << (2 * self.length // 3).bit_length() - 1

    def runs(
        self, text: BlockText, width: int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and anchor of each short run of windows that share an anchor.

        An anchor is encoded as its bucket followed by 32 bits of its hash. Hash collisions only
        add candidates. A nonzero ``width`` overrides the default anchor width.
        """
        valid_mask = np.ones(len(text.data), bool)
        for end in text.borders[1:]:
            valid_mask[max(0, end - self.length + 1) : end] = False
        padded = text.data + bytes(self.length)
        starts = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        prev_hash = np.uint64(0)
        for offset in range(0, len(valid_mask), _WINDOW_BATCH_SIZE):
            batch_mask = valid_mask[offset : offset + _WINDOW_BATCH_SIZE]
            data = padded[offset : offset + len(batch_mask) + self.length - 1]
            min_hashes = self._least_hashes(data, width or self.width)
            min_hashes = (min_hashes | np.uint64(1)) * batch_mask
            run_starts = np.flatnonzero(min_hashes != np.r_[prev_hash, min_hashes[:-1]])
            starts.append(offset + run_starts)
            hashes.append(min_hashes[run_starts])
            prev_hash = min_hashes[-1]
        start = np.concatenate(starts)
        min_hashes = np.concatenate(hashes)
        stop = np.r_[start, len(valid_mask)][1:]
        # Periodic text keeps one anchor indefinitely; splitting such runs yields duplicate chunks.
        run, chunk = enumerate_counts(
            (stop - start + self.length - 1) // self.length * (min_hashes > 0)
        )
        start = start[run] + chunk * self.length
        mixed_hashes = _mix_hash(_mix_hash(min_hashes[run]))
        anchors = (mixed_hashes >> 32) % self.buckets << 32 | mixed_hashes & 0xFFFFFFFF
        return start, np.minimum(stop[run], start + self.length), anchors.view(np.int64)

    def sightings(self, block: pa.Table) -> pa.Table:
        """Aggregate a block's anchor occurrences into one row per bucket.

        For each distinct anchor, record its first section, its capped occurrence count and
        whether it occurs in more than one document.
        """
        text = BlockText.of(block)
        start, _, anchors = self.runs(text)
        order = np.argsort(anchors)
        anchors, start, doc_indices = (
            anchors[order],
            start[order],
            text.document_at(start)[order],
        )
        group_starts = run_start_indices(anchors)
        fields = {
            "keys": anchors[group_starts].astype(np.uint32),
            "sections": (
                np.minimum.reduceat(start, group_starts) // _SECTION_BYTES
            ).astype(np.uint16),
            "uses": np.diff(group_starts, append=len(anchors))
            .clip(max=MAX_OCCURRENCES + 1)
            .astype(np.uint8),
            "shared": np.minimum.reduceat(doc_indices, group_starts)
            < np.maximum.reduceat(doc_indices, group_starts),
        }
        occurrences = pack_arrays("bucket", anchors[group_starts] >> 32, fields)
        return occurrences.append_column(
            "block", pa.repeat(block["block"][0], occurrences.num_rows)
        )

    def homes(self, occurrences: pa.Table) -> pa.Table:
        """Return, per block, the home sections of a bucket's anchors shared between documents."""
        sizes = [
            len(packed_counts) for packed_counts in occurrences["uses"].to_pylist()
        ]
        block_ids = np.repeat(occurrences["block"].to_numpy().astype(np.int64), sizes)
        keys = unpack_array(occurrences["keys"], np.uint32)
        codes, unique_keys = pd.factorize(keys)
        occurrence_counts = np.bincount(
            codes, unpack_array(occurrences["uses"], np.uint8)
        )
        min_doc_counts = np.bincount(
            codes, 1 + unpack_array(occurrences["shared"], np.uint8)
        )
        home_sections = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(
            home_sections,
            codes,
            block_ids << 16 | unpack_array(occurrences["sections"], np.uint16),
        )
        home_sections[occurrence_counts > self.max_uses] = FREQUENT
        is_shared = min_doc_counts[codes] > 1
        anchors = np.int64(occurrences["bucket"][0].as_py()) << 32 | keys[is_shared]
        return pack_arrays(
            "block",
            block_ids[is_shared],
            {"anchors": anchors, "homes": home_sections[codes[is_shared]]},
        )

    def _least_hashes(self, data: bytes, width: int) -> np.ndarray:
        """Return each window's minimum hash over its substrings of ``width`` bytes."""
        word_size = min(1 << width.bit_length() - 1, 8)
        words = np.ndarray(
            len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
        )
        hashes = _mix_hash(words.astype(np.uint64))
        for shift in _doubling_shifts(word_size, width):
            hashes = _mix_hash(hashes[:-shift]) + hashes[shift:]
        for shift in _doubling_shifts(width, self.length, done=width - 1):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
        return hashes


def lookup_home_sections(anchors: np.ndarray, home_sections: pa.Table) -> np.ndarray:
    """Map each anchor to its home section, ``FREQUENT`` or ``UNSHARED`` using its block's table."""
    indices = pd.Index(unpack_array(home_sections["anchors"], np.int64)).get_indexer(
        anchors
    )
    return np.r_[unpack_array(home_sections["homes"], np.int64), UNSHARED][indices]


def _doubling_shifts(span: int, target: int, done: int = 0) -> Iterator[int]:
    """Yield shifts that grow ``span`` to ``target``, each at most doubling ``span - done``."""
    while span < target:
        shift = min(span - done, target - span)
        yield shift
        span += shift


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> 29)
