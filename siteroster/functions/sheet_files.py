"""Executor-side file I/O for writing and reading sheets."""

import csv
import io
import re
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem

_FILE_KEY_SCHEMA = pa.schema(
    dict.fromkeys(("site_url", "sheet", "file_name"), pa.string())
)
FILES_SCHEMA = pa.schema([("site", pa.string()), *_FILE_KEY_SCHEMA])
RECORDS_SCHEMA = pa.schema(
    [*_FILE_KEY_SCHEMA, ("read_at", pa.int64()), ("fields", pa.list_(pa.string()))]
)

_BATCH_ROWS = 1000
_MAX_FIELD_SIZE = (1 << 31) - 1
# Characters that Spark escapes in partition directory names.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each ``line`` to its ``file``, partitioned by ``site`` and ``sheet``.

    The input must be sorted. Each file is written under a temporary name and renamed once
    complete, so task retries and speculative execution are safe.
    """
    fs, root = FileSystem.from_uri(uri)
    temp_name = f".partial-{uuid.uuid4().hex}"
    for (site, sheet, file_number), chunks in groupby(
        _iter_file_chunks(batches), itemgetter(0)
    ):
        partition_dir = _folder(root, site=site, sheet=sheet)
        fs.create_dir(partition_dir)
        with fs.open_output_stream(
            f"{partition_dir}/{temp_name}", compression=None
        ) as stream:
            for _, text in chunks:
                stream.write(text.as_buffer())
        fs.move(
            f"{partition_dir}/{temp_name}",
            f"{partition_dir}/part-{file_number:05}-c000.csv",
        )
    yield from ()


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Scalar]]:
    """Yield the ``(site, sheet, file)`` key and concatenated lines of each file in each batch."""
    for batch in batches:
        key_columns = batch.select(["site", "sheet", "file"]).columns
        offsets = sorted(
            {0}.union(
                *(pc.run_end_encode(col).run_ends.to_pylist() for col in key_columns)
            )
        )
        starts = pa.array(offsets[:-1], pa.int32())
        file_keys = zip(
            *(col.take(starts).to_pylist() for col in key_columns), strict=True
        )
        lines = pa.ListArray.from_arrays(offsets, batch["line"])
        texts = pc.binary_join(lines, pa.scalar("", batch["line"].type))
        yield from zip(file_keys, texts, strict=True)


def list_files(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """List the non-hidden files in each ``site`` partition as ``FILES_SCHEMA`` batches."""
    fs, root = FileSystem.from_uri(uri)

    def list_site_files(site: str, site_url: str) -> Iterator[tuple]:
        selector = FileSelector(
            _folder(root, site=site), allow_not_found=True, recursive=True
        )
        for file_info in fs.get_file_info(selector):
            _, sheet_dir, name = file_info.path.rsplit("/", 2)
            if (
                file_info.is_file
                and sheet_dir.startswith("sheet=")
                and not name.startswith((".", "_"))
            ):
                yield site, site_url, unquote(sheet_dir.removeprefix("sheet=")), name

    sites = (site for batch in batches for site in batch.to_pylist())
    return _to_record_batches(
        (file for site in sites for file in list_site_files(**site)), FILES_SCHEMA
    )


def read_files(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Stream the CSV files listed in ``FILES_SCHEMA`` batches as ``RECORDS_SCHEMA`` batches."""
    fs, root = FileSystem.from_uri(uri)
    csv.field_size_limit(_MAX_FIELD_SIZE)

    def read_records(
        site: str, site_url: str, sheet: str, file_name: str
    ) -> Iterator[tuple]:
        stream = fs.open_input_stream(
            f"{_folder(root, site=site, sheet=sheet)}/{file_name}"
        )
        with io.TextIOWrapper(stream, "utf-8", "replace", newline="") as text_stream:
            for record_index, fields in enumerate(csv.reader(text_stream)):
                yield site_url, sheet, file_name, record_index, fields

    files = (file for batch in batches for file in batch.to_pylist())
    return _to_record_batches(
        (record for file in files for record in read_records(**file)), RECORDS_SCHEMA
    )


def _folder(root: str, **partition_values: str) -> str:
    for name, value in partition_values.items():
        root += f"/{name}=" + _RESERVED_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", value
        )
    return root


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))
