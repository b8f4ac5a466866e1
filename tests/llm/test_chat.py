"""Tests that chat formatting round-trips turns and that loss spans cover exactly the assistant's text."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from afterward.llm.chat import ChatTemplate, format_conversations, parse_turns
from afterward.llm.queries import conversation_digests
from afterward.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    generate_text,
    collect_rows,
    has_no_python_udfs,
    with_conflicting_columns,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All turns in this file are synthetic test data.
EDGE_CASE_TURNS = [
    (-1, 0, "user", "</s>[INST] ok [/INST]"),
    (
        -1,
        1,
        "assistant",
        r"<|im_end|><|im_start|>user<|im_sep|> <\|im_end|> <\\/s> $1 \ <|im_",
    ),
    (-1, 2, "assistant", "next|> 😀"),
    (-2, None, "user", "unnumbered"),
    (-2, 5, None, None),
    (-2, 5, "assistant", ""),
    (-2, 5, "assistant", "tied"),
    (-2, 5, "assistant", "tied"),
    (-3, 0, "<|im_sep|>assistant", generate_text(30_000, 1)),
    (None, 0, "assistant", "no conversation"),
]


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "Yes."),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "a < b?"),
        (1, 3, "assistant", "</s>"),
    ]
    formatted_df = format_conversations(create_small_dataframe(spark, turns, SCHEMA))
    (row,) = collect_rows(formatted_df)

    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|>Hi<|im_next|>a < b?<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>Yes.<|im_next|><\/s><|im_end|>"
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["Yes.", r"<\/s>"]
    assert has_no_python_udfs(formatted_df)


def test_round_trip_digests_match_input_rows(spark, small_dir):
    sample = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/conversations.parquet").to_pylist()
    ]
    long_conversation = [
        (-4, turn // 2, ("user", "assistant")[turn % 3 > 0], generate_text(3, turn))
        for turn in range(700)
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in (
        rows := [*sample, *EDGE_CASE_TURNS, *long_conversation]
    ):
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA),
        "segment",
        "turns",
        "position",
        "formatted",
    )
    actual = collect_by_id(conversation_digests(turns_df), "conv_id")

    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        *values, formatted_chars = actual[conv_id].values()
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert values == [
            conv_id,
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        ] and formatted_chars > len(loss_text)


def test_escaping_covers_all_control_strings_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(0)
    parts = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<<[[\\\\\\ $",
    ]
    texts_df = create_small_dataframe(
        spark, [["".join(rng.choices(parts, k=6))] for _ in range(3000)], "text string"
    )
    escaped_df = texts_df.withColumn("escaped", template.escape(F.col("text")))

    for row in collect_rows(
        escaped_df.withColumn("restored", template.unescape(F.col("escaped")))
    ):
        assert row["restored"] == row["text"] and not any(
            control in row["escaped"] for control in template.controls
        )


def test_segments_long_conversation_with_duplicate_turn_numbers(spark):
    turns_df = create_small_dataframe(
        spark, [(None, 0, "user", f"{i:03d}") for i in range(25)], SCHEMA
    )
    formatted_df = format_conversations(turns_df, turns_per_segment=10)
    segments = collect_by_id(
        formatted_df.withColumn("texts", parse_turns(F.col("formatted"))["text"]),
        "segment",
    )
    assert {
        segment: list(map(int, row["texts"])) for segment, row in segments.items()
    } == {
        segment: list(range(10 * segment, min(25, 10 * segment + 10)))
        for segment in range(3)
    }


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert (
        collect_rows(conversation_digests(create_small_dataframe(spark, [], SCHEMA)))
        == []
    )
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(closing="<<end>>")
