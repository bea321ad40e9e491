"""Training data pipeline: filter, deduplicate, mix and pack raw documents into batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. Every stage except the last preserves the schema and column values
of ``docs``. Null texts are treated as empty, long texts are not truncated, and empty input produces
empty output. The packing stage relies on the row order produced by the mixing stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.llm.columns import word_count
from siteroster.llm.curriculum import mix_sources, ramp_schedule
from siteroster.llm.exact_dedup import distinct_texts
from siteroster.llm.packing import pack_batches
from siteroster.llm.quality import classify_quality
from siteroster.llm.queries import SOURCE_WEIGHTS
from siteroster.llm.simhash import near_duplicates
from siteroster.llm.tables import read_table, read_trusted_ids
from siteroster.llm.token_counts import count_tokens
from siteroster.llm.tokenizer import Tokenizer
from siteroster.scaling.ordering import first_per_key, with_position
from siteroster.workspace import stage

_PART_FILE = r"/part-(\d+)(?:[^/]*[-.]c(\d+)\.)?[^/]*\z"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with much higher perplexity than trusted documents in the same language.

    The model and thresholds are fitted on the trusted subset of ``docs``. Empty texts are dropped,
    texts exactly at the threshold are kept, and duplicate rows are kept or dropped together.
    """
    classified = classify_quality(
        _select_with_key(docs), read_trusted_ids(spark, sf_dir), carry=["key"]
    )
    rejected_keys = stage(classified.filter(~F.col("kept")).select("key"))
    return (
        _pack_keyed_rows(docs).join(rejected_keys, "key", "anti").select("document.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (nulls last)."""
    nested = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("document")
    )
    deduped = distinct_texts(nested, keep="largest", carry=["text", "document"])
    return deduped.select("text", "document.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    A Hamming distance of 2 on a 64-bit SimHash tolerates about one changed word in a thousand.
    Documents that differ by more are kept.
    """
    clusters = near_duplicates(
        _select_with_key(docs), shingle_words=3, max_distance=2, carry=["key"]
    )
    candidates = clusters.withColumn("unnamed", F.isnull("doc_id"))
    canonical = first_per_key(
        candidates, ["group_fingerprint"], ["unnamed", "doc_id", "key"]
    )
    deduped = (
        _pack_keyed_rows(docs).join(canonical, "key", "semi").dropDuplicates(["key"])
    )
    return deduped.select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, up to three times each, and sort them in training order.

    Documents with no words are never sampled. Null is treated as a separate source, each copy of a
    duplicate row is sampled, and ties in the schedule are broken by source and id.
    """
    schedule = ramp_schedule(docs, SOURCE_WEIGHTS)
    draws = mix_sources(
        _select_with_key(docs), schedule, word_count(), carry=["key"]
    ).draws
    sampled = (
        _pack_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(draws.select("key", "step"), "key")
    )
    return sampled.orderBy("step").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into batches, following the order in which the rows were written.

    ``step`` is a row's position in that order, and the step of each batch's first sequence
    increases with ``batch_id``. Steps are unique, so a duplicate row is packed once per occurrence.
    Long texts are split into multiple sequences, and an empty text yields a row with no batch.
    """
    with_order = docs.select("doc_id", "text", _write_order().alias("stored"))
    token_counts = stage(count_tokens(with_order, Tokenizer.load(), ["stored"]))
    with_steps = with_position(token_counts, "step", [], ["stored"])
    return pack_batches(with_steps, order=["step"], carry=["step"])


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _write_order() -> Column:
    """Return a write-order sort key. Part-file numbers are parsed as they outgrow zero padding."""
    file_path = F.input_file_name()
    task_id, file_no = (
        F.regexp_extract(file_path, _PART_FILE, idx).try_cast("long") for idx in (1, 2)
    )
    return F.struct(
        task_id,
        file_no,
        file_path,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )


def _key() -> Column:
    """Build a join key from the id and a content hash, since ids may be null or duplicated."""
    content_hash = F.xxhash64(
        "text", F.isnull("text"), F.to_json(F.struct("lang", "source"))
    )
    return F.concat_ws(":", "doc_id", F.hex(content_hash)).alias("key")


def _select_with_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "lang", "source", _key())


def _pack_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(_key(), F.struct("*").alias("document"))
