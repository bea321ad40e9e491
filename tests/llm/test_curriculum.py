"""Test source targets against hand-computed values and training order against schedule integrals."""

import random
from collections import Counter

import numpy as np
import pytest

from siteroster.llm.columns import word_count
from siteroster.llm.curriculum import mix_sources, ramp_schedule
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, to_multiset


def corpus(spark, sizes):
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return documents(spark, [(n, *row) for n, row in enumerate(rows)], "source string")


def build_schedule(spark, rows):
    return spark.createDataFrame(rows, "source string, weights array<double>")


def test_redistributes_excess_quota_of_small_sources(spark):
    df = corpus(spark, {"Z": [10] * 70, "a": [10] * 11, "é": [10], None: [10] * 18})
    mix = mix_sources(df, ramp_schedule(df, (1, 2, 3)), word_count())
    # Of 1000 words, "é" is capped at 30. Redistributing its excess pushes "a" over its cap of 330,
    # and the other two sources split the remainder equally.
    assert_same_rows(
        mix.documents.groupBy("source", "source_size", "target").sum("taken"),
        [
            ("Z", 700, 320.0, 320),
            ("a", 110, 330.0, 330),
            ("é", 10, 30.0, 30),
            (None, 180, 320.0, 320),
        ],
    )


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + rank % 3 for rank, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                name for name in weights if weights[name] * scale > 3 * sizes[name]
            ]
        ):
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_targets_match_reference_for_skewed_sources(spark):
    rng = random.Random(10)
    names = [None, "", "é", "🙂", *"abcdefgXYZ"]
    sizes = {
        name: rng.choices(range(30), k=rng.choice([1, 2, 5, 80])) for name in names
    }
    df = corpus(spark, sizes)
    targets = reference_targets({n: sum(s) for n, s in sizes.items()})
    actual = mix_sources(
        df, ramp_schedule(df, (1, 2, 3)), word_count()
    ).documents.collect()
    for name, doc_sizes in sizes.items():
        rows = [row for row in actual if row.source == name]
        assert sorted(row.size for row in rows) == sorted(doc_sizes)
        assert all(row.target == pytest.approx(targets[name]) for row in rows)
        assert all(
            row.source_size == sum(doc_sizes) and row.taken <= 3 * row.size
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[name]) <= max(doc_sizes) / 2


def test_order_follows_schedule_regardless_of_partitioning(spark, many_tasks):
    rng = random.Random(9)
    weights = {"early": [4.0, 0.0, 0.0, 2.0], "late": [0.0, 3.0], "steady": [1.0]}
    df = corpus(
        spark, {name: [rng.randint(1, 9) for _ in range(200)] for name in weights}
    )
    schedule = build_schedule(spark, list(weights.items()))
    draws = (
        mix_sources(df, schedule, word_count(), share=1.5)
        .draws.orderBy("step")
        .collect()
    )

    assert [row.step for row in draws] == list(range(len(draws)))
    assert [row.position for row in draws] == sorted(row.position for row in draws)
    positions = np.linspace(0, 1, 60_001)
    cum_weights = {
        name: np.cumsum(
            np.interp(positions, np.linspace(0, 1, len(source_weights)), source_weights)
        )
        for name, source_weights in weights.items()
    }
    total_words = sum(len(row.text.split()) for row in df.collect())
    scale = 1.5 * total_words / sum(curve[-1] for curve in cum_weights.values())
    taken = Counter()
    for row in draws:
        expected = scale * np.interp(row.position, positions, cum_weights[row.source])
        assert taken[row.source] + row.size / 2 == pytest.approx(expected, abs=0.2)
        taken[row.source] += row.size
    assert all(
        abs(taken[name] - scale * cum_weights[name][-1]) < 4.7 for name in weights
    )
    assert_same_rows(
        mix_sources(df.repartition(5), schedule, word_count(), share=1.5).draws, draws
    )


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    rows += [
        (n, "two words", name)
        for n, name in enumerate(["unplanned", "negative", "blank"])
    ]
    schedule_rows = [(None, [1.0, None]), (None, [0.5]), ("negative", [-1.0])]
    schedule_rows += [("blank", []), ("absent", [9.0])]
    df = documents(spark, rows, "source string")
    actual = mix_sources(
        df, build_schedule(spark, schedule_rows), word_count(), share=50
    ).documents
    assert to_multiset(actual, "doc_id", "source") == Counter(
        (n, source) for n, _, source in rows
    )
    for row in actual.collect():
        epochs = 3 if row.source is None and row.size else 0
        assert (row.taken, len(row.steps)) == (epochs * row.size, epochs)
    assert to_multiset(
        actual.filter("doc_id between 900 and 904"), "size"
    ) == to_multiset([(0,), (0,), (0,), (42_000,), (4,)])


def test_empty_corpus_returns_empty_mix(spark):
    df = corpus(spark, {})
    mix = mix_sources(df, ramp_schedule(df, (1, 2)), word_count())
    assert mix.draws.isEmpty() and mix.documents.isEmpty()
