"""Schemas and readers for the training corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from siteroster.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. It may have columns beyond those in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents labeled as high quality and not labeled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 and toxic is distinct from 1").select("doc_id")
