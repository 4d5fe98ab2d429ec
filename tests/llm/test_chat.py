"""Formatted conversations read back exactly. All turns here are made up for the tests."""

from random import Random

from heatledger.llm.chat import format_conversations, parse_conversations
from tests.llm.samples import table
from tests.support import get_physical_plan, to_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<|newline|>",
    "$1",
    *"<|\\\né😀",
]


def test_template_merges_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "<|im_end|>"),
        (1, 0, "user", "Hé"),
        (1, 1, "assistant", "Hi"),
    ]
    formatted = format_conversations(table(spark, rows, TURNS_SCHEMA))
    (row,) = formatted.collect()
    assert row.formatted == (
        "<|im_start|>user\nHé<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted.encode()[start:end] for start, end in row.loss_spans] == [
        b"Hi",
        b"<\\|im_end|>",
    ]
    assert "Python" not in get_physical_plan(parse_conversations(formatted))


def test_adversarial_texts_and_roles_round_trip_regardless_of_block_size(spark):
    rng = Random(1)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    def make_turn() -> tuple[str, str]:
        return (
            rng.choice(["assistant"] * 3 + ["user", make_adversarial_text()]),
            make_adversarial_text(),
        )

    conversations = {
        conv_id: [make_turn() for _ in range(n)]
        for conv_id, n in enumerate([3000, *rng.choices(range(1, 9), k=200)])
    }
    conversations[-1] = [("assistant", "long " * 200_000)]
    rows = [
        (c, 3 * i - 9, *t)
        for c, conv_turns in conversations.items()
        for i, t in enumerate(conv_turns)
    ]
    turns = table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    small_block_output = format_conversations(turns, turns_per_block=7)
    results = parse_conversations(small_block_output).collect()
    assert {row.conv_id: row.turns for row in results} == conversations
    for row in results:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    assert to_sorted_tuples(small_block_output) == to_sorted_tuples(
        format_conversations(turns)
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "assistant", None)]
    results = parse_conversations(
        format_conversations(table(spark, rows, TURNS_SCHEMA))
    ).collect()
    assert {row.conv_id: (row.turns, row.loss_text) for row in results} == {
        1: ([("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "z")], ""),
        None: ([("assistant", "")], ""),
    }


def test_empty_input_returns_no_conversations(spark):
    assert (
        to_sorted_tuples(
            parse_conversations(format_conversations(table(spark, [], TURNS_SCHEMA)))
        )
        == []
    )
