"""A tokenizer for a published byte-level BPE vocabulary, with character offsets for each token."""

import base64
import os
import re
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The GPT-2 split pattern, with possessive quantifiers to avoid backtracking on long words.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

_LONG_WHITESPACE_LENGTH = 100_000
# Python also counts U+001C to U+001F as whitespace; the split pattern does not.
_WHITESPACE_RUN_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2,}")


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer backed by a rank file, which has one base64 token and its id per line.

    The file's contents are serialized with tasks and shipped to the executors.
    """

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a rank file, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        return cls(file.read_bytes())

    def __getstate__(self) -> dict[str, bytes]:
        return {"rank_file": self.rank_file}

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Special-token strings are treated as plain text."""
        encode = self._encoding.encode_to_numpy
        return np.concatenate(
            [
                encode(part, disallowed_special=())
                for part in _split_long_whitespace(text)
            ]
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points.

        If a multi-byte character is split across tokens, each of their spans includes it.
        """
        byte_lengths = self._token_bytes[self.encode(text)]
        byte_ends = np.cumsum(byte_lengths)
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[byte_ends - byte_lengths] - 1, char_counts[byte_ends - 1]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(bytes.split, self.rank_file.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        byte_lengths[list(self._ranks.values())] = [len(token) for token in self._ranks]
        return byte_lengths


def _split_long_whitespace(text: str) -> list[str]:
    """Split before the last character of each long whitespace run to avoid a regex stack overflow.

    ``SPLIT_PATTERN`` splits at these positions anyway, so the resulting tokens are unchanged.
    """
    if len(text) < _LONG_WHITESPACE_LENGTH:
        return [text]
    runs = (match.span() for match in _WHITESPACE_RUN_PATTERN.finditer(text))
    split_points = [
        stop - 1
        for start, stop in runs
        if stop - start >= _LONG_WHITESPACE_LENGTH and stop < len(text)
    ]
    return [text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])]
