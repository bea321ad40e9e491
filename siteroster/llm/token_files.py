"""Store a corpus as a single stream of token ids in seekable binary files for data loaders.

    FOLDER/000000-0000.planes, ...   the token stream, in file name order; see ``planes``
    FOLDER/index                     one Parquet row per file, with its offset in the stream

Texts are shuffled once, range-partitioned by document id, and each task tokenizes and writes its
own partition. Token ids are therefore never shuffled, and a file's ``start`` offset is computed
from one row per preceding file. Task retries are idempotent (same bytes, same file names), and
the index is written last.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.llm.arrays import slice_by_size
from siteroster.llm.columns import or_empty
from siteroster.llm.encoder import Encoder
from siteroster.llm.planes import DOCUMENT_DTYPE, PlaneFormat, PlaneReader, PlaneWriter
from siteroster.scaling.ordering import OrderedGroups
from siteroster.sinks.datasets import read_dataset, write_dataset
from siteroster.workspace import stage

_INDEX_FOLDER = "index"
_FILE_INDEX_SCHEMA = (
    "task int, serial int, file string, n_ids long, first_doc_id long, last_doc_id long"
)
_TEXT_BYTES_PER_BATCH = 8 << 20
_IDS_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a token stream written by :func:`write_token_files`."""

    folder: Folder

    @property
    def index(self) -> DataFrame:
        """``file_no, file, start, n_ids, first_doc_id, last_doc_id`` for each file."""
        return read_dataset(self.folder / _INDEX_FOLDER)

    def documents(self) -> DataFrame:
        """Decode the files into one ``doc_id, start, n_tokens, ids`` row per document.

        ``start`` is the document's token offset in the stream. ``ids`` is a binary column of
        little-endian uint32 values. Both ``ids`` and ``n_tokens`` include the end token.
        """
        num_partitions = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        files = self.index.repartitionById(num_partitions, F.col("file_no").cast("int"))
        read = partial(_read_documents, uri=self.folder.arrow_uri())
        return files.mapInArrow(
            read, "doc_id long, start long, n_tokens long, ids binary"
        )

    def window(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, reading only the chunks needed."""
        fs, base_path = FileSystem.from_uri(self.folder.arrow_uri())
        overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
        parts = [np.zeros(0, np.uint32)]
        for entry in self.index.filter(overlaps).orderBy("start").collect():
            with fs.open_input_file(f"{base_path}/{entry.file}") as file:
                parts.append(
                    PlaneReader(file).ids(start - entry.start, stop - entry.start)
                )
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, including the end token, reading only the chunks needed.

        If ``doc_id`` is duplicated, the first match is returned. An unknown id raises ``KeyError``.
        """
        fs, base_path = FileSystem.from_uri(self.folder.arrow_uri())
        in_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        if entry := self.index.filter(in_range).orderBy("start").first():
            with fs.open_input_file(f"{base_path}/{entry.file}") as file:
                reader = PlaneReader(file)
                if (row := _get_doc_ids(reader.documents).index(doc_id).as_py()) >= 0:
                    lengths = reader.documents["n_tokens"]
                    return reader.ids(lengths[:row].sum(), lengths[: row + 1].sum())
        raise KeyError(doc_id)


def write_token_files(
    documents: DataFrame,
    folder: Folder,
    encoder: Encoder,
    end_id: int = 0,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    file_ids: int = 1 << 26,
) -> TokenFiles:
    """Write each text's token ids, followed by ``end_id``, to a new folder in ``doc_id`` order.

    Chunks of ``chunk_ids`` tokens are split into planes of ``plane_bits`` bits (1 or 8). Files roll
    over at the first document boundary at or after ``file_ids`` tokens, so a very long text just
    produces a larger file. The folder must be on a filesystem that PyArrow can access from the
    executors.

    Null and empty texts produce only the end token. Rows are not deduplicated; null ids sort
    first, and ties on ``doc_id`` are broken by a hash of the text. Invalid UTF-8 bytes are encoded
    as U+FFFD. Other columns are ignored, and empty input produces an empty index.
    """
    if not 0 <= end_id < 1 << 32 or file_ids < 1:
        raise ValueError(
            "the end id must be an unsigned 32-bit number, and a file must hold an id"
        )
    if folder.exists():
        raise FileExistsError(folder.path)
    id_bits = max(encoder.largest_id, end_id, 1).bit_length()
    plane_format = PlaneFormat(-(-id_bits // 8), plane_bits, chunk_ids)
    folder.create()

    sort_keys = ("doc_id", F.xxhash64("text"))
    text = F.make_valid_utf8(or_empty()).alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text)
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tokenizer = folder.spark.sparkContext.broadcast({"definition": encoder.definition})
    writer = _RangeWriter(folder.arrow_uri(), tokenizer, plane_format, end_id, file_ids)
    with_partition_id = sorted_texts.withColumn("task", F.spark_partition_id())
    files = stage(with_partition_id.mapInArrow(writer.write, _FILE_INDEX_SCHEMA))
    ordered_files = OrderedGroups.of(files, [], ["task", "serial"]).with_position(
        "file_no"
    )
    index = ordered_files.with_total_before("start", F.col("n_ids")).rows
    columns = ("file_no", "file", "start", "n_ids", "first_doc_id", "last_doc_id")
    write_dataset(index.select(*columns), folder / _INDEX_FOLDER)
    return TokenFiles(folder)


@dataclass(frozen=True)
class _RangeWriter:
    """Tokenizes one partition of sorted texts and writes it to token files."""

    uri: str
    tokenizer: Broadcast
    format: PlaneFormat
    end_id: int
    file_ids: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(self.uri)
        for (task, file_seq), file_batches in groupby(
            self._encoded(batches), itemgetter(0)
        ):
            file_name = f"{task:06d}-{file_seq:04d}.planes"
            temp_path = f"{base_path}/_partial-{file_name}-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as file:
                writer = PlaneWriter(file, self.format)
                for _, documents, ids in file_batches:
                    writer.append(documents, ids)
                written_docs = writer.finish()
            fs.move(temp_path, f"{base_path}/{file_name}")
            doc_id_range = pc.min_max(_get_doc_ids(written_docs))
            yield pa.record_batch(
                {
                    "task": pa.array([task], pa.int32()),
                    "serial": pa.array([file_seq], pa.int32()),
                    "file": [file_name],
                    "n_ids": [written_docs["n_tokens"].sum()],
                    "first_doc_id": [doc_id_range["min"]],
                    "last_doc_id": [doc_id_range["max"]],
                }
            )

    def _encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
        """Yield ``(output file key, document records, token ids)`` one batch at a time."""
        encode = self._started()
        file_seq = 0
        remaining = self.file_ids
        for batch in _split_text_batches(batches):
            documents, ids = self._with_end_ids(batch["doc_id"], encode(batch["text"]))
            while len(documents):
                end_offsets = np.cumsum(documents["n_tokens"])
                n_docs = min(
                    np.searchsorted(end_offsets, remaining) + 1, len(documents)
                )
                n_ids = end_offsets[n_docs - 1]
                yield (batch["task"][0].as_py(), file_seq), documents[:n_docs], ids[
                    :n_ids
                ]
                documents = documents[n_docs:]
                ids = ids[n_ids:]
                remaining = remaining - n_ids
                if remaining <= 0:
                    file_seq, remaining = file_seq + 1, self.file_ids

    def _started(self) -> Callable[[pa.Array], pa.LargeListArray]:
        """Return the encode function, cached in the worker's copy of the broadcast value.

        Workers keep that copy between tasks, so the encoder's word cache is reused as well.
        """
        worker_cache = self.tokenizer.value
        if "encode" not in worker_cache:
            worker_cache["encode"] = Encoder(worker_cache["definition"]).start()
        return worker_cache["encode"]

    def _with_end_ids(
        self, doc_ids: pa.Array, encoded: pa.LargeListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = encoded.value_lengths().to_numpy()
        documents = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["n_tokens"] = lengths + 1
        return documents, np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), self.end_id
        )


def _split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            yield batch[rows]


def _get_doc_ids(documents: np.ndarray) -> pa.Array:
    return pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])


def _read_documents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
            reader = PlaneReader(file)
            file_offsets = np.r_[0, np.cumsum(reader.documents["n_tokens"])]
            for rows in slice_by_size(np.diff(file_offsets), _IDS_PER_BATCH):
                offsets = file_offsets[rows.start : rows.stop + 1]
                ids = np.split(
                    reader.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": _get_doc_ids(reader.documents[rows]),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [token_ids.tobytes() for token_ids in ids],
                    }
                )
