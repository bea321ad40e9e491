"""Queries that run each operator with production settings on the tables in a data directory."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.folders import Folder
from siteroster.llm.collocations import mine_collocations
from siteroster.llm.columns import word_count
from siteroster.llm.curriculum import mix_sources, ramp_schedule
from siteroster.llm.encoder import Encoder
from siteroster.llm.exact_dedup import exact_duplicates
from siteroster.llm.licenses import scan_licenses
from siteroster.llm.manifest import build_manifest
from siteroster.llm.packing import pack_batches
from siteroster.llm.quality import classify_quality
from siteroster.llm.simhash import near_duplicates
from siteroster.llm.substring_dedup import remove_duplicate_substrings
from siteroster.llm.tables import read_table, read_trusted_ids
from siteroster.llm.token_counts import attribute_tokens, count_tokens, split_paragraphs
from siteroster.llm.token_files import write_token_files
from siteroster.llm.tokenizer import Tokenizer
from siteroster.workspace import new_temp_path

SOURCE_WEIGHTS = (1, 2, 3)

_SQL_DIR = resources.files(__package__) / "sql"
EXACT_COPIES_SQL = (_SQL_DIR / "exact_copies.sql").read_text("utf-8")
TOP_COLLOCATIONS_SQL = (_SQL_DIR / "top_collocations.sql").read_text("utf-8")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on trusted documents and flag those to keep."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that each paragraph contributes to its document."""
    documents = read_table(spark, data_dir, "documents")
    return attribute_tokens(documents, Tokenizer.load(), split_paragraphs())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose text or notice appears in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's tokens into training batches, minimizing padding."""
    return pack_batches(
        count_tokens(read_table(spark, data_dir, "documents"), Tokenizer.load())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, and at which steps."""
    documents = read_table(spark, data_dir, "documents")
    mix = mix_sources(documents, ramp_schedule(documents, SOURCE_WEIGHTS), word_count())
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "steps"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate cluster."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "group_fingerprint"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate to keep, which is the one with the largest ID."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing substrings that occur in earlier documents."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token ID files, then read back each document's location and checksum."""
    folder = Folder(spark, new_temp_path(spark, "tokens"))
    files = write_token_files(
        read_table(spark, data_dir, "documents"), folder, Encoder.load()
    )
    return files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations per language by association strength."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with one root hash for the dataset and an inclusion proof per document."""
    return build_manifest(read_table(spark, data_dir, "documents"))
