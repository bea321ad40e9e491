"""Test the Kneser-Ney model against a textbook reference, and the classifier on held-out labels."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import filterfalse

import pytest

from siteroster.llm.blocks import Blocks
from siteroster.llm.kneser_ney import END, START, KneserNey
from siteroster.llm.quality import classify_quality
from siteroster.llm.tables import read_table, read_trusted_ids
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, to_multiset, executed_plan


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for k in range(order - 1, 0, -1):
            counts[k] = Counter(ngram[1:] for ngram in counts[k + 1])
        self.following = defaultdict(dict)
        self.discounts = {}
        for k, ngram_counts in counts.items():
            n = Counter(ngram_counts.values())
            self.discounts[k] = [0, *(self.discount(n, count) for count in (1, 2, 3))]
            for ngram, count in ngram_counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def discount(n, count):
        if not n[count] or not n[1] + n[2]:
            return count / 2
        estimate = (
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def grams(self, text):
        data = START * (self.order - 1) + (text or "").encode() + END
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        log_likelihood = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-log_likelihood / ngram_counts.total())


def is_held_out(text):
    return int.from_bytes(sha256((text or "").encode()).digest()) < 0.2 * 2**256


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(random.Random(0), 400)], 3)
    for context in (b"ka", b"zz", b"z ", START * 2):
        assert sum(
            model.probability(context + bytes([b])) for b in range(256)
        ) == pytest.approx(1)


def test_perplexities_and_thresholds_match_reference_model(spark, many_tasks):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 80), "ab"[n >= 34]) for n in range(40)]
    rows += [(50, "@@ ## QQ ZZ " * 30, "a"), *((*row, None) for row in EDGE_CASE_ROWS)]
    trusted_ids = [*range(30), 39, 3, 900, 905, 12345, None]
    trusted_texts = {text for n, text, _ in rows if n in trusted_ids and n is not None}
    model = ReferenceModel(filterfalse(is_held_out, trusted_texts), 5)

    docs_df = documents(spark, rows, "lang string")
    scored_rows = classify_quality(
        docs_df, ids(spark, trusted_ids), carry=["text", "kept"]
    ).collect()

    assert Counter((row.doc_id, row.text, row.lang) for row in scored_rows) == Counter(
        rows
    )
    for row in scored_rows:
        assert row.n_bytes == len((row.text or "").encode())
        assert row.perplexity == pytest.approx(model.perplexity(row.text), rel=1e-5)
        score_by_text = {
            other.text or "": other.perplexity
            for other in scored_rows
            if other.lang == row.lang
        }
        held_out_scores = [
            score_by_text[text]
            for text in trusted_texts & score_by_text.keys()
            if text and is_held_out(text)
        ]
        calibration_scores = sorted(
            held_out_scores if len(held_out_scores) >= 3 else score_by_text.values()
        )
        assert row.threshold_from == ("held_out" if row.lang == "a" else "all_texts")
        quantile = calibration_scores[math.ceil(len(calibration_scores) * 2 / 3) - 1]
        expected_threshold = 1.5 * quantile * 2 ** (32 / (row.n_bytes + 1))
        assert row.threshold == pytest.approx(expected_threshold, rel=2e-3)
    assert [row.doc_id for row in scored_rows if row.lang and not row.kept] == [50]
    assert not any(row.kept for row in scored_rows if not row.text)


@pytest.mark.parametrize("copied", [30, 0], ids=["junk", "trusted"])
def test_many_duplicates_do_not_change_scores_or_thresholds(spark, copied):
    rng = random.Random(4)
    # The junk document is synthetic test data.
    rows = [
        *((n, generate_text(rng, 80), "a") for n in range(30)),
        (30, "@@ ## QQ ZZ " * 30, "a"),
    ]
    duplicates = [(n, *rows[copied][1:]) for n in range(100, 300)]
    trusted_df = ids(spark, [*range(15), *(n for n, *_ in duplicates if copied < 15)])

    def classify_by_id(corpus):
        scored_rows = classify_quality(
            documents(spark, corpus, "lang string"), trusted_df
        ).collect()
        return {row.doc_id: row for row in scored_rows}

    baseline = classify_by_id(rows)
    with_duplicates = classify_by_id(rows + duplicates)

    assert len(with_duplicates) == len(rows + duplicates)
    for doc_id, row in with_duplicates.items():
        original = baseline.get(doc_id, baseline[copied])
        assert row.kept == (original.doc_id != 30)
        assert row.perplexity == pytest.approx(original.perplexity)
        assert row.threshold == pytest.approx(original.threshold)


def test_junk_near_duplicates_are_rejected_without_affecting_other_rows(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    sample_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    baseline_df = classify_quality(
        sample_df, read_trusted_ids(spark, data_dir), carry=["text"]
    )
    junk_row = baseline_df.filter("lang = 'es' and n_bytes > 200 and not kept").first()
    spam_rows = [(-n, f"{junk_row.text} {n}", "es") for n in range(1, 501)]
    combined_df = sample_df.union(spark.createDataFrame(spam_rows, sample_df.schema))
    result_df = classify_quality(
        combined_df, read_trusted_ids(spark, data_dir), carry=["text"]
    )
    assert_same_rows(result_df.filter("doc_id >= 0"), baseline_df)
    assert to_multiset(result_df.filter("doc_id < 0"), "kept") == {(False,): 500}


def test_training_deduplicates_texts_regardless_of_which_copy_is_trusted(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, 60), generate_text(rng, 60)]
    reference_model = ReferenceModel(texts, 3)
    docs_df = documents(
        spark, [(n, texts[n % 2], "a") for n in range(40)] * 2, "lang string"
    )
    trusted_df = ids(spark, [17, 22, 38])
    single_shard_model = replace(KneserNey.train(docs_df, 3), shards=1)
    for model in (None, single_shard_model):
        for row in classify_quality(
            docs_df, trusted_df, model, 3, held_out=0, carry=["text"]
        ).collect():
            assert row.perplexity == pytest.approx(
                reference_model.perplexity(row.text), rel=1e-5
            )


def test_pretrained_model_scores_document_spanning_multiple_batches(spark):
    rng = random.Random(3)
    training_texts = [generate_text(rng, 300), None]
    model = KneserNey.train(documents(spark, enumerate(training_texts)), order=2)
    text = generate_text(rng, 30) * 15_000
    docs_df = documents(spark, [(1, text, "a")], "lang string")
    (row,) = classify_quality(docs_df, ids(spark, []), model).collect()
    assert row.perplexity == pytest.approx(
        ReferenceModel(training_texts, 2).perplexity(text), rel=1e-5
    )


def test_handles_empty_trusted_set_and_empty_input(spark):
    docs_df = documents(spark, [(1, "any text", "a")], "lang string")
    (row,) = classify_quality(docs_df, ids(spark, [])).collect()
    assert row.kept and row.perplexity == pytest.approx(256)
    assert classify_quality(
        documents(spark, [], "lang string"), ids(spark, [1])
    ).isEmpty()


def test_keeps_held_out_good_documents_and_rejects_most_junk(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    training_df = read_trusted_ids(spark, data_dir).filter("doc_id % 2 = 0")
    predictions_df = classify_quality(
        read_table(spark, data_dir, "documents"), training_df
    )
    held_out_df = read_table(spark, data_dir, "labels").join(
        training_df, "doc_id", "anti"
    )
    confusion_matrix = to_multiset(
        predictions_df.join(held_out_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.75 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_training_and_scoring_share_one_shuffle_of_the_texts(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    blocks = Blocks.of(read_table(spark, data_dir, "documents"), 1 << 20)
    model = KneserNey.train_on_blocks(blocks, 3, read_trusted_ids(spark, data_dir))
    plan = executed_plan(model.perplexities(blocks))
    assert plan.count("_compress") == 1 and plan.count("FlatMapCoGroupsInArrow") == 3
