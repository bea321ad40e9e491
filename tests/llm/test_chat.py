"""Exact round-trip tests for the chat template. All turns are synthetic."""

import random
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from siteroster.llm import chat
from tests.llm.corpora import LONG_TEXT
from tests.support import assert_same_rows, executed_plan

PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def turns(spark, rows):
    schema = f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
    conflicting_cols = dict.fromkeys(
        ("text", "place", "flat", "start", "loss", "turns"), F.lit("clash")
    )
    return spark.createDataFrame(rows, schema).withColumns(conflicting_cols)


def say(text):
    return [{"type": "text", "text": text}]


def parse_formatted(formatted):
    text = F.col("text")
    return formatted.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_loss_text(text, F.col("loss_spans")),
    )


def reference_format(conversation):
    def escape(text):
        def starts_control_string(i):
            return (text[i] + text[i + 1 :].lstrip("\\")).startswith(
                chat.CONTROL_STRINGS
            )

        return "".join(
            char + "\\" * starts_control_string(i) for i, char in enumerate(text)
        )

    text, spans = "", []
    for role, content in conversation:
        text += f"<|turn|>{escape(role)}<|content|>"
        spans += [(len(text), len(text + escape(content)))] * (role == "assistant")
        text += f"{escape(content)}<|end|>\n"
    return text, spans


def test_text_and_loss_spans_match_reference(spark):
    rng = random.Random(1)
    fragments = [*chat.CONTROL_STRINGS, *"<[|\\\n é🙂", "s>", "INST]", chat.END]
    roles = ["user", "assistant", "<s>"]
    convs = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(5)
        ]
        for _ in range(60)
    ]
    rows = [
        (n, i, r, say(t))
        for n, conv in enumerate(convs)
        for i, (r, t) in enumerate(conv)
    ]
    formatted = chat.format_conversations(turns(spark, rows[::-1]))
    expected = [(n, *reference_format(conv)) for n, conv in enumerate(convs)]
    assert_same_rows(formatted.select("conv_id", "text", "loss_spans"), expected)


def test_attachments_become_numbered_placeholders(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        *say("What is <|image_9|>?"),
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    follow_up = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "image", "uri": "huge.png", "width": 2**31 - 1, "height": 2**31 - 1},
        {"type": "image"},
        {"type": "hologram", "text": "unknown type"},
        None,
    ]
    rows = [
        (1, 2, "user", follow_up),
        (1, 0, "user", question),
        (1, 1, "assistant", say("A 🐈.")),
    ]
    result = chat.format_conversations(turns(spark, rows))
    (row,) = result.collect()

    assert row.text == (
        "<|turn|>user<|content|><|image_1|>\nWhat is <\\|image_9|>?\n<|audio_2|><|end|>\n"
        "<|turn|>assistant<|content|>A 🐈.<|end|>\n"
        "<|turn|>user<|content|><|document_3|>\n<|image_4|>\n<|image_5|>\nunknown type\n<|end|>\n"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["A 🐈."]
    assert [tuple(attachment) for attachment in row.attachments] == [
        ("<|image_1|>", "image", "cat.png", 3),
        ("<|audio_2|>", "audio", "purr.wav", 38),
        ("<|document_3|>", "document", "cats.pdf", 3000),
        ("<|image_4|>", "image", "huge.png", 1280),
        ("<|image_5|>", "image", None, 1),
    ]
    assert row.attachment_tokens == 4322
    plan = executed_plan(result)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.TURN,
        chat.CONTENT,
        chat.END,
        *"<|\\[\n🙂$",
        "s>",
        "INST]",
    ]

    def adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    convs = {
        conv_id: [
            (rng.choice(["assistant", adversarial_text()]), adversarial_text())
            for _ in range(4)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, turn, role, say(text))
        for conv_id, conv in convs.items()
        for turn, (role, text) in enumerate(conv)
    ]
    rng.shuffle(rows)
    formatted = chat.format_conversations(turns(spark, rows))
    answers = {
        n: [text for role, text in convs[n] if role == "assistant"] for n in convs
    }
    assert_same_rows(
        parse_formatted(formatted), [(n, convs[n], answers[n]) for n in convs]
    )
    for row in formatted.collect():
        assert [row.text.count(control) for control in chat.CONTROL_STRINGS] == [
            12,
            0,
            0,
            0,
            0,
        ]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    rows = [
        (1, None, "user", say("last")),
        (1, 0, "user", say("b")),
        (1, 0, "user", say("a")),
        (1, 1, "assistant", say(LONG_TEXT)),
        (1, 1, "assistant", say(LONG_TEXT)),
        (None, 0, None, None),
        (None, 1, "assistant", say(None)),
    ]
    answers = [("assistant", LONG_TEXT)] * 2
    assert_same_rows(
        parse_formatted(chat.format_conversations(turns(spark, rows))),
        [
            (
                1,
                [("user", "a"), ("user", "b"), *answers, ("user", "last")],
                [LONG_TEXT] * 2,
            ),
            (None, [("", ""), ("assistant", "")], [""]),
        ],
    )
    assert chat.format_conversations(turns(spark, [])).isEmpty()


def test_conversation_with_many_turns_round_trips(spark):
    text = F.concat(F.repeat(F.lit("🙂a"), 100), F.col("id").cast("string"))
    df = spark.range(40_000).selectExpr("id", "id % 1 as conv_id", "id as turn")
    df = df.withColumns({"role": F.lit("assistant"), "parts": chat.text_parts(text)})
    ((_, parsed, loss_texts),) = parse_formatted(
        chat.format_conversations(df)
    ).collect()
    assert (
        loss_texts
        == [turn.content for turn in parsed]
        == [f"{'🙂a' * 100}{n}" for n in range(40_000)]
    )


def test_concatenated_turns_match_formatted_conversation(spark, many_tasks):
    rng = random.Random(8)
    mixed_parts = [{"type": "image"}, *say("a"), {"type": "audio"}]
    contents = [None, [], say(None), say("</s>🙂"), mixed_parts]
    roles = ["user", "assistant", None]
    turn_numbers = [None, *range(20)]
    rows = [
        tuple(map(rng.choice, ([1, 1, 1, 2, None], turn_numbers, roles, contents)))
        for _ in range(400)
    ]
    df = turns(spark, [*rows, (3, 0, "assistant", say(LONG_TEXT))])
    formatted_turns = chat.format_turns(df).orderBy("conv_id", "place").collect()

    expected = []
    for conv_id, conv in groupby(formatted_turns, lambda turn: turn.conv_id):
        text, spans, attachments = "", [], []
        for position, turn in enumerate(conv):
            assert turn.place == position
            spans += [
                (len(text) + start, len(text) + stop) for start, stop in turn.loss_spans
            ]
            text, attachments = text + turn.text, attachments + turn.attachments
        expected.append((conv_id, text, spans, attachments))
    assert_same_rows(chat.format_conversations(df).drop("attachment_tokens"), expected)
    assert chat.format_turns(turns(spark, [])).isEmpty()


def test_format_turns_spreads_large_conversation_across_partitions(spark, many_tasks):
    df = spark.range(8000).selectExpr(
        "id % 1 as conv_id", "id as turn", "'user' as role"
    )
    formatted = chat.format_turns(
        df.withColumn("parts", chat.text_parts(F.lit("hello")))
    )
    rows = formatted.select("place", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.place for row in rows) == list(range(8000))
    assert max(Counter(row.task for row in rows).values()) < 4000
