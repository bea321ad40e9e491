"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.llm.columns import pack_row, row_schema_with, text_bytes, unpack_row
from siteroster.llm.hamming_trie import BITS, hamming_edges
from siteroster.scaling.components import with_component
from siteroster.scaling.joins import skew_join
from siteroster.workspace import stage

SEED = 42

# Process arbitrarily long texts in chunks that end on word boundaries.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_HASH_BATCH_SIZE = 60_000


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint.

    Returns ``doc_id, fingerprint, component_id, group_fingerprint`` for every row.

    Two documents are connected if their fingerprints (16 hex digits) differ in at most
    ``max_distance`` bits. ``component_id`` is the smallest ID in the row's connected component,
    including the row itself, and ``group_fingerprint`` is that document's fingerprint. Document
    text is never shuffled.

    Null, empty and whitespace-only texts have fingerprint 0, which is matched like any other.
    Duplicate rows each produce an output row. Rows with null IDs are also clustered; a component
    with only null IDs has a null ``component_id`` but is still identified by ``group_fingerprint``.
    Empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = documents.select(pack_row(carry), text_bytes().alias("data"))
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    hashed_docs = stage(
        texts.mapInArrow(fingerprint_fn, row_schema_with(texts, "code long"))
    )
    fingerprints = stage(
        hashed_docs.groupBy("code").agg(F.min("row.doc_id").alias("doc_id"))
    )

    edges = stage(hamming_edges(fingerprints.select("code"), max_distance))
    labeled_edges = with_component(edges, ["hub"], ["code"], row_count=edges.count())
    components = labeled_edges.select("code", "component_id").distinct()
    candidates = fingerprints.select(
        "code", F.struct(F.isnull("doc_id"), "doc_id", "code").alias("own")
    )
    members = stage(candidates.join(components, "code"))
    canonical_docs = members.groupBy("component_id").agg(F.min("own").alias("head"))
    canonical = F.coalesce("head", "own")
    labels = candidates.join(
        skew_join(members, canonical_docs, ["component_id"]).select("code", "head"),
        "code",
        "left",
    ).select(
        "code",
        canonical["doc_id"].alias("component_id"),
        canonical["code"].alias("group_code"),
    )
    labeled_docs = skew_join(hashed_docs, labels, ["code"]).withColumns(
        {
            "fingerprint": F.format_string("%016x", "code"),
            "group_fingerprint": F.format_string("%016x", "group_code"),
        }
    )
    return unpack_row(labeled_docs, "fingerprint", "component_id", "group_fingerprint")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are joined with
    spaces and weighted by frequency. A text with fewer than ``shingle_words`` words is treated as
    a single shingle.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    shifted = (
        islice(it, i, None)
        for i, it in enumerate(tee(chain(first_words, words), len(first_words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while (batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = (simhash(text.as_py(), shingle_words) for text in batch["data"])
        yield pa.record_batch(
            {"row": batch["row"], "code": pa.array(fingerprints, pa.int64())}
        )
