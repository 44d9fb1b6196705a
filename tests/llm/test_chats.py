"""Tests for chat parsing, grouping and formatting. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from lakesmelt.llm.chat_layouts import Field, extract_canonical_turns
from lakesmelt.llm.chat_template import ChatTemplate, format_chats
from lakesmelt.llm.conversations import group_turns
from lakesmelt.llm.queries import chat_digests
from tests.llm.support import sha256
from tests.support import assert_rows_equal, frame, max_partition_fraction

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
TURN_ROW_SCHEMA = "conv_id long, turn int, role string, text string"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def converted(spark, records, **options):
    texts = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    df = frame(spark, "number int, record string", *enumerate(texts))
    df = df.withColumns({"layout": F.lit(1), "turns": F.lit(2), "row": F.lit(3)})
    return extract_canonical_turns(df, **options).sort("number").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    posts = [
        {"author": {"role": role}, "body": {"text": text}}
        for role, text in SAMPLE_TURNS
    ]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    records = {
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
        },
        "speakers": {"conversations": speakers, "id": 7},
        "thread": {"thread": {"posts": posts}},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "prompt": {"prompt": "Hi", "completion": "Hello", "system": None},
        "question": {"answer": "Hello", "question": "Hi"},
    }
    rows = converted(spark, records.values())
    assert [(row.layout, row.turns, row.row) for row in rows] == [
        (layout, SAMPLE_TURNS, 3) for layout in records
    ]


def test_fingerprint_depends_only_on_json_paths(spark):
    records = [{"a": [{"b": 1}], "c": 2}, {"c": None, "a": [{"b": "x"}] * 3}]
    records.append({"a": {"b": 1}, "c": 2})
    first, second, third = (row.fingerprint for row in converted(spark, records))
    assert first == second != third


def test_handles_optional_fields_nulls_and_unknown_layouts(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {
            "messages": [
                {"role": None, "content": "null"},
                {"role": "tool", "content": None},
                None,
            ]
        },
        *[
            None,
            "",
            "{broken",
            "[1]",
            {"messages": []},
            {"prompt": {"x": 1}, "completion": "y"},
        ],
    ]
    assert [row.turns for row in converted(spark, records)] == [
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        [("", "null"), ("tool", ""), ("", "")],
        *[None] * 6,
    ]
    custom_layouts = {
        "ticket": (Field("user", "ticket.ask"), Field("assistant", "reply"))
    }
    (row,) = converted(
        spark, [{"ticket": {"ask": "Hi"}, "reply": "Hello"}], layouts=custom_layouts
    )
    assert row.turns == SAMPLE_TURNS
    assert converted(spark, []) == []


def test_turn_order_is_deterministic_with_ties_and_nulls(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 2, "b", None),
        (1, 2, None, "x"),
        (1, 2, None, "x"),
    ]
    rows.append((None, 0, "c", "y"))
    turns_df = frame(spark, TURN_ROW_SCHEMA, *rows).withColumns(
        {"said": F.lit(1), "part": F.lit(2)}
    )
    assert_rows_equal(
        group_turns(turns_df),
        [
            (1, None, [("", "x"), ("", "x"), ("b", ""), ("a", "last")]),
            (None, None, [("c", "y")]),
        ],
    )
    assert group_turns(frame(spark, TURN_ROW_SCHEMA)).collect() == []


def test_skewed_key_is_split_into_bounded_chunks_across_partitions(
    spark, large_cluster
):
    turns = [("user", f"{i:04}") for i in range(1_500)] + [("user", "same")] * 500
    rows = [(None, None, *turn) for turn in reversed(turns)] + [(1, 0, "user", "Hi")]
    grouped_df = group_turns(
        frame(spark, TURN_ROW_SCHEMA, *rows).repartition(3), max_bytes=2_000
    )
    chunks = [
        row.turns for row in grouped_df.filter("conv_id IS NULL").sort("part").collect()
    ]
    assert [turn for chunk in chunks for turn in chunk] == turns
    assert max(map(len, chunks)) <= 51
    assert max_partition_fraction(grouped_df.select(F.explode("turns"))) < 0.6
    assert_rows_equal(grouped_df.filter("conv_id = 1"), [(1, None, [("user", "Hi")])])


def test_digests_are_independent_of_chunk_size(spark, large_cluster):
    roles = ["user", "assistant", None]
    rows = [
        (conv_id, n, roles[n % 3], f"é</s>{n}")
        for conv_id in (None, 1)
        for n in range(200)
    ]
    rows += [(2, 0, "assistant", "long" * 500), (3, 0, "user", None)]
    messages = F.expr(
        "transform(turns, turn -> struct(turn.role AS role, turn.text AS content))"
    )
    record = F.to_json(F.struct(messages.alias("messages")))

    def compute_digests(max_bytes):
        grouped_df = group_turns(frame(spark, TURN_ROW_SCHEMA, *rows), max_bytes)
        return chat_digests(grouped_df.withColumn("record", record))

    chunked_df = compute_digests(500)
    assert_rows_equal(chunked_df, compute_digests(10**6))
    loss_text = "".join(f"é</s>{n}" for n in range(1, 200, 3))
    conversation_df = chunked_df.filter("conv_id = 1").select(
        "n_turns", "loss_chars", "loss_sha256"
    )
    assert_rows_equal(conversation_df, [(200, len(loss_text), sha256(loss_text))])


def test_format_chats_renders_text_and_loss_spans(spark):
    chats_df = frame(
        spark,
        TURNS_SCHEMA,
        [("user", "</s>[INST]"), ("assistant", "😀\\")],
        [],
        None,
        [None],
    )
    assert_rows_equal(
        format_chats(chats_df.withColumn("formatted", F.lit(0))).select(
            "formatted", "loss_spans"
        ),
        [
            (
                r"<|turn|>user<|text|><\/s>[\INST]</s><|turn|>assistant<|text|>😀\\</s>",
                [(61, 64)],
            ),
            ("", []),
            (None, None),
            ("<|turn|><|text|></s>", []),
        ],
    )
    assert format_chats(frame(spark, TURNS_SCHEMA)).collect() == []


def test_adversarial_and_long_turns_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        "<|turn|>",
        "<|text|>",
        "</s>",
        "[/INST]",
        "<",
        "|",
        "/s>",
        "\\",
        "$0",
        "\n",
        "😀",
        "a",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(size)
        ]
        for size in [*range(1, 9)] * 30 + [20_000]
    ]
    chats += [[("assistant", "long \\ " * 100_000)], chats[0]]
    formatted = F.col("formatted")
    parsed_df = format_chats(frame(spark, TURNS_SCHEMA, *chats), template).select(
        template.read_turns(formatted),
        template.read_masked(formatted, F.col("loss_spans")),
    )
    assert_rows_equal(
        parsed_df,
        [(c, [text for role, text in c if role == "assistant"]) for c in chats],
    )


def test_rejects_ambiguous_markers():
    for marker in ("#", "###", "<s>x", "a\\b"):
        with pytest.raises(ValueError, match="control string"):
            ChatTemplate(turn_start=marker)
