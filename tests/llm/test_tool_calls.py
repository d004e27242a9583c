"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
from itertools import count
from random import Random

import pytest

from starline.llm.tool_calls import format_conversations
from starline.llm.tool_json import canonical_json, check_schema, read_json, violations
from starline.sources.scratch import Scratch
from tests.llm.samples import prose, table, with_clashing_columns
from tests.support.data import tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "any": {},
    "add": {
        "type": "object",
        "required": ["terms"],
        "properties": {
            "terms": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "integer", "minimum": 0},
            },
            "unit": {
                "type": ["string", "null"],
                "enum": ["m", "km", None],
                "maxLength": 2,
            },
        },
        "additionalProperties": False,
    },
}


def call(call_id, *dependencies, name="any", arguments=None):
    arguments = (
        {"uses": [{"$ref": dep} for dep in dependencies]}
        if arguments is None
        else arguments
    )
    return "tool_call", json.dumps(
        {"name": name, "id": call_id, "arguments": arguments}
    )


def result(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def to_turn_rows(*conversations):
    return [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def messages_by_conversation(formatted_df):
    messages = {}
    for row in sorted(tuples(formatted_df), key=lambda row: row.part):
        messages.setdefault(row.conv_id, []).extend(
            json.loads(row.transcript)["messages"]
        )
    return messages


def outline(message):
    """Return ``a`` for call a, ``=a`` for its result, or else the content, plus any problems."""
    if "tool_call" in message:
        label = message["tool_call"]["id"]
    else:
        label = (
            f"={message['tool_call_id']}"
            if "tool_call_id" in message
            else message["content"]
        )
    return " ".join([label, *message.get("problems", [])])


def test_equal_values_have_same_canonical_json():
    variants = [
        '{"b": [1.0, 2.5e0, -0.0], "a": "\\u00e9\\n"}',
        '{"a":"é\\u000a","b":[1,2.50,0]}',
    ]
    assert set(map(canonical_json, map(read_json, variants))) == {
        '{"a":"é\\n","b":[1,2.5,0]}'
    }


@pytest.mark.parametrize(
    "text", ["", "{} x", "NaN", "1e999", '"\\ud800"', "[" * 10**5], ids=range(6)
)
def test_read_json_accepts_only_strict_json(text):
    with pytest.raises(ValueError):
        read_json(text)


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ({"terms": [1, {"$ref": "a"}], "unit": None}, []),
        ([], ["$: type"]),
        ({"x": 1}, ["$.terms: required", "$.x: not allowed"]),
        (
            {"terms": [], "unit": "mile"},
            ["$.terms: minItems", "$.unit: enum", "$.unit: maxLength"],
        ),
        (
            {"terms": [True, -1, "2"]},
            ["$.terms[0]: type", "$.terms[1]: minimum", "$.terms[2]: type"],
        ),
    ],
)
def test_schema_violations(arguments, expected):
    assert list(violations(arguments, TOOLS["add"])) == expected


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"x": {"oneOf": []}}})


def test_transcript_is_canonical(spark):
    add_call = call("a", name="add", arguments='{"terms": [1, 2.0]}')
    turns = [("user", "Sum?"), result("a", 3), add_call]
    transcript = (
        '{"messages":[{"content":"Sum?","role":"user"},{"role":"assistant","tool_call":'
        '{"arguments":{"terms":[1,2]},"id":"a","name":"add"}},'
        '{"content":3,"name":"add","role":"tool","tool_call_id":"a"}]}'
    )
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, to_turn_rows(turns)), TOOLS
    )
    assert tuples(formatted_df) == [(0, 0, 3, 1, [], transcript)]


def test_invalid_turns_are_retained_and_flagged(spark):
    conversations = [
        [
            call("a"),
            call("a", "x"),
            result("a"),
            result("a", 2),
            result("b"),
            ("tool", "[]"),
        ],
        [
            call("a", "gone", name="nope"),
            result("a"),
            call("b", name="add", arguments={}),
        ],
        [
            call("c", "a"),
            call("a", "b"),
            call("b", "a"),
            call("d", "d"),
            *map(result, "abcd"),
        ],
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, to_turn_rows(*conversations)), TOOLS
    )
    outlines = {
        c: list(map(outline, m))
        for c, m in messages_by_conversation(formatted_df).items()
    }
    assert outlines[0] == [
        "a",
        "=a",
        "a repeated_id",
        "=a repeated_id",
        "=b orphan_result",
        "[] malformed",
    ]
    assert outlines[1] == [
        "a unknown_tool unknown_dependency",
        "=a",
        "b invalid_arguments $.terms: required unanswered",
    ]
    assert sorted(outlines[2][::2]) == [
        "a circular_dependency",
        "b circular_dependency",
        "c",
        "d circular_dependency",
    ]


def test_shuffled_turns_are_sorted_topologically(spark, as_on_a_cluster):
    rng, conversations = Random(0), []
    for _ in range(40):
        ids = list("abcdefg")
        turns = [
            call(call_id, *rng.sample(ids[:n], min(n, 2)))
            for n, call_id in enumerate(ids)
        ]
        turns += [*map(result, ids), ("user", "hello")]
        conversations.append(rng.sample(turns, len(turns)))
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, to_turn_rows(*conversations)), TOOLS
    )
    transcripts = messages_by_conversation(formatted_df)
    assert [len(transcripts[conv_id]) for conv_id in range(40)] == [15] * 40
    for messages in transcripts.values():
        labels = list(map(outline, messages))
        for position, message in enumerate(messages):
            if "tool_call" in message:
                assert labels[position + 1] == f"={labels[position]}"
                dependencies = message["tool_call"]["arguments"]["uses"]
                assert all(
                    f"={dep['$ref']}" in labels[:position] for dep in dependencies
                )


def test_long_chain_preserves_order_and_is_split_into_parts(spark, as_on_a_cluster):
    chain = [call("0"), result("0")]
    chain += [
        turn
        for n in range(1, 1300)
        for turn in (call(str(n), str(n - 1)), result(str(n)))
    ]
    rows = to_turn_rows(chain, [("user", "short")])
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows + rows[::7]), TOOLS
    )
    parts = sorted(row[:3] for row in tuples(formatted_df))
    assert parts == [(0, 0, 1000), (0, 1, 1000), (0, 2, 600), (1, 0, 1)]
    labels = list(map(outline, messages_by_conversation(formatted_df)[0]))
    assert labels == [f"{prefix}{n}" for n in range(1300) for prefix in ("", "=")]


def test_reversed_chain_is_sorted_in_few_passes(spark, monkeypatch):
    original_keep_measured = Scratch.keep_measured
    write_counter = count(1)

    def spy_keep_measured(*arguments):
        assert next(write_counter) <= 12
        return original_keep_measured(*arguments)

    monkeypatch.setattr(Scratch, "keep_measured", spy_keep_measured)
    chain = [call("0"), *(call(str(n), str(n - 1)) for n in range(1, 250))]
    cyclic_calls = [
        call("x", "a"),
        call("a", "b"),
        call("b", "c"),
        call("c", "a", "y"),
        call("y"),
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, to_turn_rows(chain[::-1], cyclic_calls)), TOOLS
    )
    outlines = {
        c: list(map(outline, m))
        for c, m in messages_by_conversation(formatted_df).items()
    }
    assert outlines[0] == [f"{n} unanswered" for n in range(250)]
    order = [label[0] for label in outlines[1]]
    assert order.index("y") < order.index("a") < order.index("x")
    assert {label[0] for label in outlines[1] if "circular_dependency" in label} == set(
        "abc"
    )


def test_edge_case_rows(spark):
    long_text = prose(0, 60_000)
    rows = [
        *[(1, 0, "user", long_text)] * 2,
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 7, "tool_call", None),
        (2, 0, "user", "tie"),
        (2, 0, "assistant", "tie"),
        (None, 2, *call("a")),
        (None, 1, *result("a")),
    ]
    actual, actual_from_reversed = (
        messages_by_conversation(
            format_conversations(with_clashing_columns(turns), TOOLS)
        )
        for turns in (
            table(spark, TURNS_SCHEMA, rows),
            table(spark, TURNS_SCHEMA, rows[::-1]),
        )
    )
    assert actual == actual_from_reversed
    assert list(map(outline, actual[1])) == [long_text, "", " malformed", "last"]
    assert list(map(outline, actual[2])) == ["tie", "tie"]
    assert list(map(outline, actual[None])) == ["a", "=a"]


def test_empty_input(spark):
    assert format_conversations(table(spark, TURNS_SCHEMA, []), TOOLS).isEmpty()
