"""Test collocation mining against Python and SQL reference implementations, on synthetic text."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from siteroster.llm import queries
from siteroster.llm.collocations import (
    mine_collocations,
    score_phrases,
    with_neighbour_counts,
)
from siteroster.llm.phrase_counts import count_phrases
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, executed_plan, settings

WORDS = [
    "the",
    "The",
    "new",
    "york",
    "new york",
    "new\tyork  city",
    "É",
    "é",
    "a",
    "a\x01",
    "a-b",
]
SEPARATORS = [*[" "] * 20, *".,;:!?\n\v\f\r"]
LANGUAGES = ["en", "en", "en ", "", None, "und"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)

    def random_text():
        return "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS)
            for _ in range(rng.randrange(150))
        )

    random_rows = [(n, random_text(), rng.choice(LANGUAGES)) for n in range(60)]
    return [
        *random_rows,
        (60, "ha " * 500, "en"),
        *((*row, "odd") for row in EDGE_CASE_ROWS),
    ]


def reference_counts(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, language in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        lang_counts = counts["und" if language is None else language]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", segment)
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(rows, max_words, min_count, nested_percent, top_k):
    for language, freq in reference_counts(rows, max_words).items():
        candidates = {
            words: n for words, n in freq.items() if len(words) >= 2 and n >= min_count
        }
        nested = {
            words[i : i + size]
            for words, outer_count in candidates.items()
            for size in range(2, len(words))
            for i in range(len(words) - size + 1)
            if 100 * outer_count >= nested_percent * freq[words[i : i + size]]
        }
        scored = []
        for words in candidates.keys() - nested:
            n, splits = freq[words], [
                (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, k = min(
                (10**6 * n * n // (left * right), k)
                for k, (left, right) in enumerate(splits)
            )
            scored.append((-score, -n, " ".join(words).encode(), splits[k]))
        for rank, (score, n, phrase, split) in enumerate(
            sorted(scored)[:top_k], start=1
        ):
            yield language, rank, phrase.decode(), -n, *split, freq[()], -score


@pytest.mark.parametrize(
    "parameters", [(3, 10, 50, 2000), (5, 2, 30, 40), (2, 1, 0, None)]
)
def test_ranks_and_counts_match_reference(spark, many_tasks, rows, parameters):
    actual = mine_collocations(documents(spark, rows, "lang string"), *parameters)
    assert_same_rows(actual, reference_collocations(rows, *parameters))


@pytest.mark.parametrize(("shard_bytes", "fan_out"), [(4000, 4), (300, 4096)])
def test_counts_are_independent_of_shard_size_and_fan_out(
    spark, rows, shard_bytes, fan_out
):
    short_rows = [row for row in rows if len(row[1] or "") < 40 * shard_bytes]
    actual = count_phrases(
        documents(spark, short_rows, "lang string"), 4, 2, shard_bytes, fan_out
    )
    counts = reference_counts(short_rows, 4).items()
    expected = [
        (lang, " ".join(p), n)
        for lang, freq in counts
        for p, n in freq.items()
        if n >= 2
    ]
    assert_same_rows(actual, expected)


def test_neighbour_counts_when_frequent_word_spans_many_ranges(spark):
    counts = [("", 10**6), ("of", 9000), *((f"w{n}", 50) for n in range(300))]
    counts += [(f"of w{n}", 40 if n == 250 else 20) for n in range(300)]
    counts += [(f"w{n} of", 30) for n in range(300)]
    df = spark.createDataFrame(counts, "phrase string, count long").selectExpr(
        "'en' lang", "*"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = with_neighbour_counts(df, range_records=50)
    actual = {
        row.phrase: (row.prefixes, row.suffixes, row.extension)
        for row in result.collect()
    }
    assert result.count() == len(counts) and "Join" not in executed_plan(result)
    assert actual["of"] == ([10**6], [10**6], 40)
    assert all(
        actual[f"of w{n}"] == ([10**6, 9000], [10**6, 50], 0) for n in range(300)
    )
    assert all(
        actual[f"w{n} of"] == ([10**6, 50], [10**6, 9000], 0) for n in range(300)
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count, total = 10**15, 10**16
    df = spark.createDataFrame(
        [
            ("en", "just below", count, [total, count + 1], [total, count], 0),
            ("en", "a tied cut", 10, [total, 10**5, 10], [total, 10**6 + 1, 101], 4),
            ("en", "half nested", 10, [total, 10], [total, 10], 5),
        ],
        "lang string, phrase string, count long, prefixes array<long>, suffixes array<long>, "
        "extension long",
    )
    assert_same_rows(
        score_phrases(df, 50).select("phrase", "l", "r", "score"),
        [("just below", count + 1, count, 999_999), ("a tied cut", 10**5, 101, 9)],
    )


def test_input_without_words_returns_no_collocations(spark):
    for input_rows in ([], [(1, None, None), (2, " . ", "en")]):
        assert mine_collocations(
            documents(spark, input_rows, "lang string"), min_count=1
        ).isEmpty()


def test_top_collocations_match_sql_on_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(queries.TOP_COLLOCATIONS_SQL).to_arrow_table()
    actual = queries.top_collocations(spark, str(data_dir))
    assert actual.columns == expected.column_names and expected.num_rows > 1000
    assert_same_rows(actual, expected)
