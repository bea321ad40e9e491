"""Test each corpus pipeline stage on regular and edge-case rows."""

import random
import statistics
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from siteroster.llm.curriculum import ramp_schedule
from siteroster.llm.packing import pack_batches
from siteroster.llm.queries import SOURCE_WEIGHTS
from siteroster.llm.simhash import simhash
from siteroster.llm.tables import SCHEMAS, read_table
from siteroster.llm.tokenizer import Tokenizer
from siteroster.workspace import stage
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

METADATA_SCHEMA = "lang string, source string, n_chars long"
JUNK, COPY, NEAR_COPY = 60, 61, 62


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    texts = [generate_text(rng, 150) for _ in range(60)]
    texts += ["$$$ BUY!! ### " * 50, texts[0], texts[1].replace(" ", "  ", 1)]
    regular_rows = [
        (n, text, "xx", "abc"[n % 3], len(text)) for n, text in enumerate(texts)
    ]
    return regular_rows + [(*row, None, None, None) for row in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows, METADATA_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, 1, 0) for n in range(0, 60, 2)] + [(JUNK, 0, 0), (1, None, None)]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def kept_by(spark, data_dir):
    def run_stage(stage_name, condition="true"):
        docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(condition)
        result_df = dict(corpus_pipeline.STAGES)[stage_name](spark, docs_df, data_dir)
        output_rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes and set(output_rows) <= set(
            docs_df.collect()
        )
        return output_rows

    return run_stage


def count_dropped_ids(rows, output_rows):
    return Counter(row[0] for row in rows) - Counter(row.doc_id for row in output_rows)


def test_quality_stage_drops_junk_empty_texts_and_unknown_scripts(rows, kept_by):
    assert count_dropped_ids(rows, kept_by("quality")) == Counter([JUNK, 900, 901, 904])


def test_exact_dedup_keeps_last_duplicate(rows, kept_by):
    assert count_dropped_ids(rows, kept_by("exact_dedup")) == Counter(
        [0, 900, 905, None]
    )


def test_near_dedup_keeps_first_duplicate(rows, kept_by):
    assert count_dropped_ids(rows, kept_by("near_dedup")) == Counter(
        [COPY, NEAR_COPY, 901, 902, 905, None]
    )


def test_near_dedup_drops_edited_copies_iff_within_hamming_distance_two(
    spark, data_dir
):
    rng = random.Random(15)
    texts, distances = [], []
    for _ in range(60):
        words = generate_text(rng, 2000).split()
        edited_words = [*words[:700], "changed", *words[701:]]
        texts += [" ".join(words), " ".join(edited_words)]
        a, b = (simhash(text.encode(), 3) % 2**64 for text in texts[-2:])
        distances.append((a ^ b).bit_count())
    docs_df = documents(
        spark,
        [(n, text, "xx", "a", 0) for n, text in enumerate(texts)],
        METADATA_SCHEMA,
    )
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.drop_near_copies(spark, docs_df, data_dir).collect()
    }
    dropped_ids = set(range(120)) - retained_ids
    assert dropped_ids == {
        2 * i + 1 for i, distance in enumerate(distances) if distance <= 2
    }
    assert distances.count(0) < 30 and len(dropped_ids) > 48


def test_mixing_upsamples_small_sources_at_most_three_times(kept_by):
    doc_counts = Counter(row.doc_id for row in kept_by("mixing"))
    assert {doc_counts[doc_id] for doc_id in range(63)} == {
        3
    } and not doc_counts.keys() & {900, 901, 902}


def test_mixing_samples_by_weight_and_favours_high_weight_sources_late(kept_by):
    mixed_rows = kept_by("mixing", "source is not null")
    source_counts = Counter(row.source for row in mixed_rows)
    assert [source_counts[source] for source in "abc"] == pytest.approx(
        [10.5, 21, 31.5], abs=0.5
    )
    first_half_counts = Counter(
        row.source for row in mixed_rows[: len(mixed_rows) // 2]
    )
    assert (
        first_half_counts["a"] > source_counts["a"] / 2
        and first_half_counts["c"] < source_counts["c"] / 2
    )


def test_packing_includes_all_tokens_in_storage_order(spark, rows, data_dir):
    reversed_df = stage(documents(spark, rows[::-1], METADATA_SCHEMA))
    packed_rows = (
        corpus_pipeline.pack(spark, reversed_df, data_dir)
        .orderBy("batch_id", "slot")
        .collect()
    )
    encode = Tokenizer.load().encode
    assert sum(row.n_tokens for row in packed_rows) == sum(
        len(encode(row[1] or "")) for row in rows
    )
    for length in {row.padded_length for row in packed_rows}:
        ids = [
            r.doc_id
            for r in packed_rows
            if r.padded_length == length and r.doc_id in range(60)
        ]
        assert ids == sorted(ids, reverse=True)


def test_packing_orders_part_files_numerically(spark, data_dir, tmp_path):
    file_names = ["part-99999-a-c999", "part-99999-a-c1000", "part-100000-a-c000"]
    for doc_id, name in enumerate(file_names):
        pq.write_table(
            pa.table({"doc_id": [doc_id], "text": ["x"]}), tmp_path / f"{name}.parquet"
        )
    packed_df = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path)), data_dir)
    assert_same_rows(
        packed_df.select("doc_id", "step", "slot"), [(n, n, n) for n in range(3)]
    )


def test_end_to_end_batches_follow_curriculum(spark, data_root, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "pack_batches", partial(pack_batches, batch_tokens=4096)
    )
    sample_dir = str(data_root / "sf0.01")
    docs_df = read_table(spark, sample_dir, "documents")
    weights_df = docs_df.join(ramp_schedule(docs_df, SOURCE_WEIGHTS), "source").select(
        "doc_id", "weights"
    )
    packed_df = corpus_pipeline.run(spark, sample_dir).join(weights_df, "doc_id")
    packed_rows = packed_df.orderBy("batch_id", "slot").collect()

    first_steps = [row.step for row in packed_rows if row.slot == 0]
    assert first_steps == sorted(first_steps) and len(first_steps) > 100
    assert (
        statistics.correlation(*zip(*((row.batch_id, row.step) for row in packed_rows)))
        > 0.95
    )
    third = len(packed_rows) // 3
    early_mean_weight, late_mean_weight = (
        statistics.fmean(
            [row.weights[-1] for row in segment], [row.n_tokens for row in segment]
        )
        for segment in (packed_rows[:third], packed_rows[-third:])
    )
    assert late_mean_weight > 1.1 * early_mean_weight


def test_pipeline_end_to_end(spark, data_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert packed_ids >= {*range(1, 60), COPY} and not packed_ids & {
        0,
        JUNK,
        NEAR_COPY,
        900,
        901,
        902,
    }


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, apply):
    assert apply(
        spark, stage(documents(spark, [], METADATA_SCHEMA)), data_dir
    ).isEmpty()
