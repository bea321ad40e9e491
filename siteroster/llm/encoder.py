"""Token ids from a published vocabulary of the ``tokenizers`` library, a load of texts at a time.

Most of a corpus is words that it has used before. A byte-level tokenizer first splits its text at
gaps and punctuation, so a text may be cut there without changing its ids. Each distinct word then
goes through the library once, in a run of new words, and later uses are copied.
"""

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from siteroster.functions.text import WHITE_SPACE

DEFAULT_DEFINITION = "byte_bpe_50k.json"
REMEMBERED_BYTES = 16 << 20

_WORDS_PER_RUN = 50
_TEXT_BATCH_SIZE = 200
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_NONSTANDARD_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


@dataclass(frozen=True)
class Encoder:
    """The content of a tokenizer's JSON file. It travels with tasks."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a definition; by default, the usual one in the folder ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_DEFINITION)
        )
        return cls(file.read_text("utf-8"))

    @property
    def largest_id(self) -> int:
        """The largest id of the vocabulary."""
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    def start(self) -> Callable[[pa.Array], pa.LargeListArray]:
        """A function, for one thread, from valid texts without nulls to each one's ids.

        No special tokens are added, and any truncation or padding in the definition is ignored.
        """
        # A task has one core, however many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        definition = json.loads(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _is_splittable(definition):
            return _WordCache(tokenizer, definition).encode
        return lambda texts: _encode(tokenizer, texts)


class _WordCache:
    """The ids of the words seen so far. When it is full, the older half stays: the common words."""

    def __init__(self, tokenizer: Tokenizer, definition: dict):
        sizes = {
            number: len(token) for token, number in definition["model"]["vocab"].items()
        }
        sizes |= {
            each["id"]: len(each["content"].encode())
            for each in definition["added_tokens"]
        }
        self._token_bytes = np.bincount([*sizes], [*sizes.values()]).astype(np.int64)
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        data, borders = _to_bytes_and_offsets(texts)
        is_cut = _safe_split_mask(data)
        is_cut[borders] = True
        cuts = np.flatnonzero(is_cut)
        known = len(self._words)
        numbered = pa.concat_arrays(
            [self._words, _from_bytes_and_offsets(data, cuts)]
        ).dictionary_encode()
        words = numbered.dictionary
        ids = pa.concat_arrays([self._ids, self._encode_words(words[known:])])
        by_word = ids.take(numbered.indices[known:])
        while words.nbytes > REMEMBERED_BYTES:
            words = words[: len(words) // 2]
        self._words, self._ids = words, ids[: len(words)]
        firsts = by_word.offsets.take(np.searchsorted(cuts, borders))
        return pa.LargeListArray.from_arrays(firsts, by_word.values)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Join words wherever they could be cut again, and divide the runs' tokens by length."""
        data, borders = _to_bytes_and_offsets(words)
        ends_run = ~_safe_split_mask(data)[borders] | (
            np.arange(len(borders)) % _WORDS_PER_RUN == 0
        )
        ids = _encode(
            self._tokenizer, _from_bytes_and_offsets(data, borders[ends_run])
        ).values
        starts = np.r_[0, np.cumsum(self._token_bytes[ids.to_numpy()])]
        return pa.LargeListArray.from_arrays(np.searchsorted(starts, borders), ids)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    parts = [pa.array([], _TOKEN_IDS_TYPE)]
    for first in range(0, len(texts), _TEXT_BATCH_SIZE):
        load = texts[first : first + _TEXT_BATCH_SIZE].to_pylist()
        encodings = tokenizer.encode_batch_fast(load, add_special_tokens=False)
        parts.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(parts)


def _is_splittable(definition: dict) -> bool:
    """Whether this is plain byte-level BPE: tokens cover every byte and never cross a safe cut."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]

    def reaches_out(added: dict) -> bool:
        content = np.frombuffer(added["content"].encode(), np.uint8)
        return (
            added["lstrip"]
            or added["rstrip"]
            or _char_end_mask(content, " \n.,;:!?").any()
        )

    return (
        not definition.get("normalizer")
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(map(model.get, _NONSTANDARD_BPE_OPTIONS))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(reaches_out, definition["added_tokens"]))
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Whether each place from the start to the end of a text lies inside it and may be cut.

    That holds at the start of a gap, between a letter and punctuation, and after a lone line feed.
    """
    is_letter = _char_end_mask(data, string.ascii_letters)
    may_end_gap = _char_end_mask(data, WHITE_SPACE)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = ~may_end_gap[:-1] & _char_end_mask(data[1:], " \n")
    is_cut[1:-1] |= is_letter[:-1] & _char_end_mask(data[1:], ".,;:!?")
    is_cut[2:-1] |= ~may_end_gap[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_cut


def _char_end_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Whether each byte is the last one of any of these characters in UTF-8."""
    table = np.isin(
        np.arange(256), [character.encode()[-1] for character in characters]
    )
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the places where they start and the last one ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(content, np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def _from_bytes_and_offsets(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(borders), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(borders) - 1, *buffers)
