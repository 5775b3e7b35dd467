"""Round-trip tests for formatting and parsing conversations. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from somnolake.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_trained_text,
)
from tests.llm.support import assert_no_python_udfs, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def formatted(spark, rows, template=DEFAULT_TEMPLATE):
    conversations = format_conversations(table(spark, rows, SCHEMA), template)
    assert_no_python_udfs(conversations)
    parsed_cols = {
        "turns": template.parse(F.col("text")),
        "trained": extract_trained_text("segments"),
    }
    return {
        row.conv_id: row for row in conversations.withColumns(parsed_cols).collect()
    }


def test_escapes_turns_only_where_needed(spark):
    rows = [(1, 2, "assistant", r"\### a </turn>"), (1, 0, "system", "# a: <b>")]
    rows += [(1, 1, "user", r"C:\x")]
    conversation = formatted(spark, rows)[1]
    assert conversation.text.splitlines() == [
        "### system: # a: <b></turn>",
        r"### user: C:\\x</turn>",
        r"### assistant: \\#\## a <\/turn></turn>",
    ]
    assert (conversation.escaped_turns, conversation.trained) == (2, rows[0][3])


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<|start|>", ":\n", "<|end|>")]
)
def test_round_trips_embedded_delimiters_without_turn_injection(spark, template):
    delimiters = list(vars(template).values())
    fragments = [
        *delimiters,
        *(delim[:-1] for delim in delimiters),
        *"".join(delimiters),
        "\\",
        "\n",
        "$1",
        "é",
        "😴",
    ]
    rng = random.Random(8)

    def generate_fuzz_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", generate_fuzz_text(3)]),
            generate_fuzz_text(8),
        )
        for conv_id in range(300)
        for turn in range(4)
    ]
    conversations = formatted(spark, rows, template)
    assert len(conversations) == 300
    for conv_id, conversation in conversations.items():
        turns = [row[2:] for row in rows if row[0] == conv_id]
        assert conversation.turns == turns
        assert conversation.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert conversation.text.count(template.closing) == 4
        assert conversation.text == "".join(
            segment.text for segment in conversation.segments
        )


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "user: a</turn>\n",
        "### a</turn>\n",
        "### a: b",
        "### a: ### b</turn>\n",
        None,
    ]
    df = table(spark, [(text,) for text in texts], "text string")
    assert df.select(DEFAULT_TEMPLATE.parse(F.col("text"))).collect() == [
        (None,)
    ] * len(texts)


def test_handles_nulls_duplicates_and_large_inputs(spark):
    long_text = "so </turn> \\ " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 1, "user", "a"), (None, 0, "assistant", long_text)]
    rows += [(2, turn, "user", str(turn)) for turn in range(20_000)]
    conversations = formatted(spark, rows)
    user_turns = [("user", text) for text in ("a", "a", "b", "last")]
    assert conversations[1].turns == [("", ""), *user_turns]
    assert conversations[None].trained == long_text
    assert [turn.text for turn in conversations[2].turns] == list(
        map(str, range(20_000))
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = table(
        spark, [(1, turn, "user", f"</turn> {turn}") for turn in range(25)], SCHEMA
    )
    parts = format_conversations(turns, turns_per_part=10).orderBy("part").collect()
    assert [part.escaped_turns for part in parts] == [10, 10, 5]
    assert (
        "".join(part.text for part in parts) == format_conversations(turns).first().text
    )


def test_handles_empty_input(spark):
    assert formatted(spark, []) == {}


@pytest.mark.parametrize(
    "marks", [{"opening": "#"}, {"separator": "\\:"}, {"closing": "\n\n"}]
)
def test_rejects_unparseable_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
