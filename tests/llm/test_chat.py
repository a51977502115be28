"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.functions import col

from linekeeper.llm import chat
from tests.llm.corpus import make_df, sorted_rows

MESSAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TYPED_MESSAGE_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>"
)


def make_text_messages(spark, rows):
    return make_df(spark, rows, MESSAGE_SCHEMA).withColumn(
        "parts", chat.text_parts(col("text"))
    )


def make_part(
    part_type,
    text=None,
    reference=None,
    width=None,
    height=None,
    seconds=None,
    pages=None,
):
    return part_type, text, reference, width, height, seconds, pages


def collect_formatted(formatted_df):
    turns = chat.parse_turns(col("text")).alias("turns")
    loss_texts = chat.extract_span_texts(col("text"), col("loss_spans")).alias(
        "trained"
    )
    return (
        formatted_df.select("*", turns, loss_texts)
        .orderBy("conv_id", "segment")
        .collect()
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        make_part("text", "Compare 😀"),
        make_part("image", reference="a.png", width=57, height=28),
        None,
        make_part("audio", reference="b.wav", seconds=1.01),
        make_part("document", reference="c.pdf", pages=3),
    ]
    answer = [make_part(None, "Like <|image|>:"), make_part("image", reference="d.png")]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    (row,) = chat.format_conversations(
        spark.createDataFrame(rows, TYPED_MESSAGE_SCHEMA)
    ).collect()

    assert row.text == (
        "<|im_start|>user<|im_sep|>Compare 😀\n<|image|>\n<|audio|>\n<|document|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>Like <\\|image|>:\n<|image|><|im_end|>\n"
    )
    assert [
        (a.reference, a.tokens, row.text[a.start : a.end]) for a in row.attachments
    ] == [
        ("a.png", 3, "<|image|>"),
        ("b.wav", 26, "<|audio|>"),
        ("c.pdf", 1536, "<|document|>"),
        ("d.png", 256, "<|image|>"),
    ]
    assert row.attachment_tokens == 3 + 26 + 1536 + 256
    assert "".join(row.text[start:end] for start, end in row.loss_spans) == (
        "Like <\\|image|>:\n<|image|>"
    )


def test_custom_visitor_and_default_tokens_for_unknown_types_and_invalid_sizes(spark):
    @dataclass(frozen=True)
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.attachment(part, "video", part["seconds"] * 100)

    parts = [
        make_part("video", seconds=2.0),
        make_part("scent"),
        make_part("audio", seconds=float("nan")),
        make_part("image", width=-99, height=-99),
    ]
    messages = spark.createDataFrame(
        [(1, 0, "user", parts), (1, 1, "user", None)], TYPED_MESSAGE_SCHEMA
    )
    (row,) = chat.format_conversations(
        messages, VideoPartVisitor(default_tokens=7)
    ).collect()

    assert row.n_turns == 2
    assert [(a.type, a.tokens, row.text[a.start : a.end]) for a in row.attachments] == [
        ("video", 200, "<|video|>"),
        ("scent", 7, "<|attachment|>"),
        ("audio", 7, "<|audio|>"),
        ("image", 7, "<|image|>"),
    ]


def test_segmented_conversation_round_trips_arbitrary_text_and_roles(strained):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
    ]
    roles = ["user", "assistant", "assistant<|im_sep|>\n"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(300)
    ]
    turns.append(("assistant", "<" + "\\" * 200_000 + "|" + "long " * 200_000))
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    segments = collect_formatted(
        chat.format_conversations(
            make_text_messages(strained, rows[::-1]), segment_turns=128
        )
    )

    assert [(row.segment, row.n_turns) for row in segments] == [
        (0, 128),
        (1, 128),
        (2, 45),
    ]
    assert [tuple(turn) for row in segments for turn in row.turns] == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [text for row in segments for text in row.trained] == assistant_texts


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (1, None, None, "first"),
        (None, 0, "user", "no conversation"),
    ]
    actual = collect_formatted(
        chat.format_conversations(make_text_messages(spark, rows))
    )

    assert sorted_rows([(row.conv_id, row.turns) for row in actual]) == [
        (
            1,
            [
                ("", "first"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", ""),
                ("assistant", ""),
            ],
        ),
        (None, [("user", "no conversation")]),
    ]
    assert chat.format_conversations(make_text_messages(spark, [])).isEmpty()
