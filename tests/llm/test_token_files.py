"""Test token files against the IDs the tokenizer produces for full texts. The texts are synthetic."""

import io
import json
import random
import sys
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from siteroster.llm import queries
from siteroster.llm.encoder import Encoder
from siteroster.llm.planes import DOCUMENT_DTYPE, PlaneFormat, PlaneReader, PlaneWriter
from siteroster.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x1c\xa0\u2003aZ9é🙂.!",
    "  ",
    "'s",
    "' ",
    "<|endoftext|>",
    "\x85",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = tokenizers.Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(encoder):
    return encoder.start()


def write_ids(ids, plane_format):
    buffer = io.BytesIO()
    writer = PlaneWriter(buffer, plane_format)
    for batch in np.array_split(np.array(ids, np.uint32), 3):
        writer.append(np.array([(7, True, len(batch))], DOCUMENT_DTYPE), batch)
    writer.finish()
    return buffer


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encode, plain_ids, texts):
    assert encode(pa.array(["skipped ", *texts])[1:]).to_pylist() == [
        *map(plain_ids, texts)
    ]


def test_encodes_whitespace_after_any_character(encode, plain_ids, monkeypatch):
    monkeypatch.setattr("siteroster.llm.encoder.REMEMBERED_BYTES", 5000)
    code_points = [*range(0x3100), *range(0xFE00, 0x10000), sys.maxunicode]
    texts = [
        f"a{chr(code_point) * 2}   b{chr(code_point)}\nc." for code_point in code_points
    ]
    for _ in range(2):
        assert encode(pa.array(texts)).to_pylist() == [*map(plain_ids, texts)]


def test_custom_tokenizer_encodes_full_text_without_truncation(encoder):
    definition = json.loads(encoder.definition)
    definition["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps(definition))
    expected = tokenizer.encode(" one two three ").ids
    tokenizer.enable_truncation(2)
    assert (
        Encoder(tokenizer.to_str()).start()(pa.array([" one two three "]))[0].as_py()
        == expected
    )


@given(st.data(), st.integers(1, 4), st.sampled_from([1, 8]), st.integers(1, 20))
def test_any_id_range_round_trips(data, id_bytes, plane_bits, chunk_ids):
    ids = data.draw(st.lists(st.integers(0, 256**id_bytes - 1), max_size=70))
    reader = PlaneReader(write_ids(ids, PlaneFormat(id_bytes, plane_bits, chunk_ids)))
    start = data.draw(st.integers(0, 80))
    stop = data.draw(st.integers(0, 80))
    assert reader.ids(0, reader.n_ids).tolist() == ids
    assert reader.ids(start, stop).tolist() == ids[start:stop]


def test_shuffle_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0301, 0x8003])
    assert PlaneFormat(2, 8).shuffle(ids).tolist() == [[2, 1, 3], [1, 3, 0x80]]
    bit_planes = PlaneFormat(2, 1).shuffle(ids).ravel().tolist()
    assert bit_planes == [0b110, 0b101, *[0] * 6, 0b011, 0b010, *[0] * 5, 0b100]
    with pytest.raises(ValueError, match="does not fit"):
        PlaneFormat(1).shuffle(ids)


def test_corruption_is_detected_and_isolated_to_one_chunk():
    ids = random.Random(0).choices(range(1 << 16), k=400)
    # Deliberately corrupt the file.
    content = bytearray(write_ids(ids, PlaneFormat(chunk_ids=100)).getvalue())
    content[50] ^= 1
    reader = PlaneReader(io.BytesIO(content))
    assert reader.ids(100, 400).tolist() == ids[100:]
    with pytest.raises(zstandard.ZstdError):
        reader.ids(99, 100)
    for truncated in (content[:-1], b""):
        with pytest.raises(ValueError, match="not a complete file"):
            PlaneReader(io.BytesIO(truncated))


@pytest.mark.parametrize(("plane_bits", "end_id"), [(8, 0), (1, 70_000)])
def test_files_form_one_token_stream_ordered_by_doc_id(
    spark, folder, many_tasks, encoder, plain_ids, plane_bits, end_id
):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randrange(60)))
        for n in rng.sample(range(-99, 800), 300)
    ] + EDGE_CASE_ROWS
    write_token_files(
        documents(spark, rows), folder, encoder, end_id, plane_bits, 100, 1000
    )
    files = TokenFiles(folder)
    stored_rows = files.documents().orderBy("start").collect()

    stored_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert_same_rows(
        stored_tokens, [(doc_id, [*plain_ids(text), end_id]) for doc_id, text in rows]
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.n_tokens for row in stored_rows] == [
        len(ids) for _, ids in stored_tokens
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    stream = [token_id for _, ids in stored_tokens for token_id in ids]
    paths = sorted(Path(folder.path).glob("*.planes"))
    readers = [PlaneReader(io.BytesIO(path.read_bytes())) for path in paths]
    assert (
        np.concatenate([reader.ids(0, reader.n_ids) for reader in readers]).tolist()
        == stream
    )
    assert all(reader.documents["n_tokens"][:-1].sum() < 1000 for reader in readers)
    assert len({path.name[:6] for path in paths}) > 1
    for start, stop in [
        (0, 1),
        (950, 5000),
        (7, 7),
        (len(stream) - 3, len(stream) + 9),
    ]:
        assert files.window(start, stop).tolist() == stream[start:stop]


def test_handles_empty_input_and_rejects_existing_output(spark, folder, encoder):
    files = write_token_files(documents(spark, []), folder, encoder)
    assert files.documents().isEmpty() and not files.window(0, 10).size
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), folder, encoder)


def test_sample_documents_round_trip(spark, data_root, plain_ids):
    data_dir = data_root / "sf0.001"
    rows = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    token_arrays = [np.array([*plain_ids(row["text"]), 0], "<u4") for row in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    assert_same_rows(
        queries.stored_tokens(spark, str(data_dir)),
        [
            (r["doc_id"], offset, len(ids), zlib.crc32(ids))
            for r, ids, offset in zip(rows, token_arrays, offsets)
        ],
    )


def test_looks_up_document_by_id(spark, folder, encoder, plain_ids):
    rng = random.Random(3)
    texts = {doc_id: generate_text(rng, 30) for doc_id in range(-8, 40, 2)} | {
        None: "no id",
        41: None,
    }
    rows = [*texts.items(), (20, texts[20])]
    files = write_token_files(
        documents(spark, rows), folder, encoder, chunk_ids=16, file_ids=300
    )
    for doc_id in (-8, 0, 20, 41):
        assert files.document(doc_id).tolist() == [*plain_ids(texts[doc_id]), 0]
    for doc_id in (-7, 42):
        with pytest.raises(KeyError):
            files.document(doc_id)
