"""Read and write Parquet or CSV datasets that round-trip losslessly, even when empty."""

import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteroster.folders import Folder
from siteroster.workspace import run_concurrently

FORMATS = ("parquet", "csv")

_METADATA_FILE = "_dataset.json"
_CSV_DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(table: DataFrame) -> DataFrameWriter:
    """Return an RFC 4180 writer that preserves whitespace. Null is an empty field; "" is quoted."""
    return table.write.format("csv").options(**_CSV_DIALECT, **_NO_TRIM_OPTIONS)


def csv_line(*columns: str) -> Column:
    """Serialize the columns to a CSV line exactly as :func:`csv_writer` would."""
    record = F.to_csv(F.struct(*columns), _CSV_DIALECT | _NO_TRIM_OPTIONS)
    return F.coalesce(F.concat(record, F.lit(_CSV_DIALECT["lineSep"])), F.lit(""))


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for the output of :func:`csv_writer`.

    By default, Spark would read a quoted empty field as null and treat NUL as an escape
    character.
    """
    return spark.read.format("csv").options(
        **_CSV_DIALECT,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        charToEscapeQuoteEscaping='"',
    )


def write_dataset(
    table: DataFrame,
    folder: Folder,
    format: str = "parquet",
    titles: Mapping[str, str] | None = None,
) -> None:
    """Atomically write a table to a new folder.

    ``titles`` maps column names to the headers used in the files. The original names are restored
    on read.
    """
    if format not in FORMATS:
        raise ValueError(
            f"unknown format {format!r}; expected one of {', '.join(FORMATS)}"
        )
    output_df = table.withColumnsRenamed(dict(titles or {}))
    writer = (
        csv_writer(output_df).option("header", True)
        if format == "csv"
        else output_df.write
    )
    metadata = {
        "format": format,
        "schema": output_df.schema.jsonValue(),
        "names": table.columns,
    }

    def write(staging_dir: Folder) -> None:
        writer.save(staging_dir.path, format)
        staging_dir.create_file(_METADATA_FILE, json.dumps(metadata))

    folder.fill(write)


def read_dataset(folder: Folder) -> DataFrame:
    """Read a dataset written by :func:`write_dataset`, restoring its original schema."""
    metadata_json = folder.read_file(_METADATA_FILE)
    if metadata_json is None:
        raise FileNotFoundError(f"no dataset at {folder.path}")
    metadata = json.loads(metadata_json)
    spark, format = folder.spark, metadata["format"]
    reader = csv_reader(spark).option("header", True) if format == "csv" else spark.read
    df = reader.load(folder.path, format, StructType.fromJson(metadata["schema"]))
    return df.toDF(*metadata.get("names", df.columns))


def write_tables(
    tables: Mapping[str, DataFrame], folder: Folder, format: str = "parquet"
) -> None:
    """Write the tables concurrently, each as a dataset in a subfolder named after it."""
    writes = (
        partial(write_dataset, df, folder / name, format) for name, df in tables.items()
    )
    run_concurrently(folder.spark, *writes)
