"""Build chat transcripts with tool calls linked to their results, ordered and validated.

Logs record calls and results in arrival order. This module hash-joins them by id, places each call
after its dependencies and each result directly after its call, and serialises each conversation as
canonical JSON. All steps are joins and partial aggregations over individual turns, so even very
long conversations are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
    xxhash64,
)

from starline.llm.text import text_or_empty
from starline.llm.tool_json import (
    Schema,
    canonical_json,
    check_schema,
    read_json,
    find_references,
    violations,
)
from starline.operators.batches import Rows, map_groups, map_rows
from starline.operators.numbering import number_rows
from starline.operators.projection import union_all
from starline.sources.scratch import Scratch

CALL, RESULT = "tool_call", "tool"

_CALL_ID_KEYS = ["conv", "call_id"]
_CALL_KEYS = ["conv", "call"]
_LAST_TURN = 2**63 - 1


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], max_messages: int = 1000
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to canonical JSON transcripts.

    The text of a ``tool_call`` turn is ``{"id", "name", "arguments"}``, and that of a ``tool`` turn
    is ``{"tool_call_id", "content"}``. An argument ``{"$ref": id}`` references another call's
    result. ``tools`` maps each tool name to the JSON Schema of its arguments.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``transcript``: one
    row per conversation, or per chunk of ``max_messages`` for longer ones. Invalid turns are kept,
    and their messages list the ``problems``: ``malformed``, ``unknown_tool``,
    ``invalid_arguments``, ``unanswered``, ``unknown_dependency``, ``circular_dependency``,
    ``orphan_result``, or ``repeated_id`` for every call or result after the first with that id.

    Identical rows are deduplicated. Ties on turn number are broken by a content hash, and null turn
    numbers sort last. Rows with a null ``conv_id`` form one conversation, null text is treated as
    empty, and a null role stays null. Text is never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    scratch = Scratch(turns.sparkSession)
    turn_number = coalesce(col("turn").cast("long"), lit(_LAST_TURN))
    normalised = turns.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conv"),
        array(turn_number, xxhash64("role", text_or_empty())).alias("place"),
        "role",
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    is_tool_turn = text_or_empty("role").isin(CALL, RESULT)
    chat_turns = normalised.filter(~is_tool_turn).withColumn(
        "order", _sort_key(col("place"))
    )
    tool_turns = _link_calls_and_results(
        scratch.keep(_parse_tool_turns(normalised.filter(is_tool_turn), tools)), scratch
    )
    messages = union_all([chat_turns, scratch.keep(tool_turns)])
    parts = _split_conversations(messages, normalised, max_messages, scratch)
    return map_groups(
        parts.select("conv", "part", "order", "role", "text", "tool", "problems"),
        ["conv", "part"],
        _serialise,
        "conv_id long, part long, n_messages int, n_calls int, problems array<string>, "
        "transcript string",
        ["order"],
    )


def _parse_payload(role: str | None, text: str) -> dict[str, Any] | None:
    """Parse a well-formed call or result, else return None. Arguments may be a JSON string."""
    if role not in (CALL, RESULT):
        return None
    try:
        payload = read_json(text)
        if not isinstance(payload, dict):
            return None
        if role == RESULT:
            fields = {
                "id": payload.get("tool_call_id"),
                "content": payload.get("content"),
            }
        else:
            arguments = payload.get("arguments", {})
            arguments = (
                read_json(arguments) if isinstance(arguments, str) else arguments
            )
            fields = {
                "id": payload.get("id"),
                "name": payload.get("name"),
                "arguments": arguments,
            }
    except ValueError:
        return None
    is_valid = isinstance(fields["id"], str) and isinstance(fields.get("name", ""), str)
    return fields if is_valid else None


def _parse_tool_turns(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Add ``call_id``, ``tool``, dependency ids (``needs``) and per-turn errors (``flaws``)."""

    def parse_turn(role: str, text: str) -> tuple:
        payload = _parse_payload(role, text)
        if payload is None:
            return None, None, [], ["malformed"]
        if role == RESULT:
            return payload["id"], None, [], []
        name = payload["name"]
        arguments = payload["arguments"]
        schema_errors = [
            f"invalid_arguments {v}"
            for v in violations(arguments, tools.get(name, True))
        ]
        errors = schema_errors if name in tools else ["unknown_tool"]
        return payload["id"], name, sorted(find_references(arguments)), errors

    return map_rows(
        turns,
        lambda rows: ((*row, *parse_turn(*row[2:])) for row in rows),
        "conv struct<id: long>, place array<long>, role string, text string, "
        "call_id string, tool string, needs array<string>, flaws array<string>",
    )


def _sort_key(
    position: Column, anchor: Column | None = None, depth: Column | None = None
) -> Column:
    """Build a key that sorts a turn at its log position, or after ``anchor`` if it was moved."""
    anchor = position if anchor is None else coalesce(anchor, position)
    depth = lit(0) if depth is None else coalesce(depth, lit(0))
    return concat(anchor, array(depth.cast("long")), position)


def _link_calls_and_results(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Join calls to results, returning each turn with its ``order``, ``tool`` and ``problems``."""
    with_id = turns.dropna(subset="call_id")
    is_call = col("role") == CALL
    first_call = F.min(struct(col("place").alias("call"), "tool", "needs")).alias(
        "first"
    )
    calls = (
        with_id.filter(is_call)
        .groupBy(*_CALL_ID_KEYS)
        .agg(first_call)
        .select(*_CALL_ID_KEYS, "first.*")
    )
    results = (
        with_id.filter(~is_call)
        .groupBy(*_CALL_ID_KEYS)
        .agg(F.min("place").alias("result"))
    )
    links = scratch.keep(
        calls.join(results.hint("shuffle_hash"), _CALL_ID_KEYS, "full")
    )

    dependencies = links.select(*_CALL_KEYS, explode("needs").alias("call_id"))
    call_lookup = links.select(*_CALL_ID_KEYS, col("call").alias("needed"))
    edges = scratch.keep(
        dependencies.join(call_lookup, _CALL_ID_KEYS, "left").drop("call_id")
    )
    dangling = edges.filter(isnull("needed")).select(
        *_CALL_KEYS, lit(True).alias("dangling")
    )
    positions = (
        union_all([dangling, *_topological_moves(edges, scratch)])
        .groupBy(*_CALL_KEYS)
        .agg(
            F.max(struct("anchor", "depth")).alias("moved"),
            bool_or("circular").alias("circular"),
            bool_or("dangling").alias("dangling"),
        )
    )

    turn_pos, call_pos = col("place"), col("call")
    is_first = turn_pos == when(is_call, call_pos).otherwise(col("result"))
    checks = {
        "repeated_id": ~is_first,
        "orphan_result": is_first & call_pos.isNull(),
        "unanswered": is_first & isnull("result"),
        "unknown_dependency": is_first & is_call & col("dangling"),
        "circular_dependency": is_first & is_call & col("circular"),
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    call_order = _sort_key(call_pos, col("moved.anchor"), col("moved.depth"))
    order = when(
        is_first & call_pos.isNotNull(),
        array_append(call_order, (~is_call).cast("long")),
    )
    joined = turns.drop("tool", "needs").join(
        links.join(positions, _CALL_KEYS, "left"), _CALL_ID_KEYS, "left"
    )
    return joined.select(
        "conv",
        "role",
        "text",
        "tool",
        order.otherwise(_sort_key(turn_pos)).alias("order"),
        concat("flaws", problems).alias("problems"),
    )


def _topological_moves(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Compute the moves that sort calls topologically, preserving log order where possible.

    A call logged before a direct or transitive dependency moves after the last such dependency
    (``anchor``), offset by the length of the longest path from it (``depth``). Iteration stops when
    no call moves further, so chains already in order add no cost. ``path`` holds the most recent
    steps leading to a call. A path that revisits a call stops there and marks every call on that
    cycle as ``circular``.
    """
    call, path = col("call"), col("path")
    cycle = F.slice(path, array_position(path, call).cast("int"), size(path))
    candidates = edges.filter("needed >= call").selectExpr(
        *_CALL_KEYS,
        "needed AS anchor",
        "1L AS depth",
        "false AS is_known",
        "array(needed) AS path",
    )
    cycles = []
    while True:
        best, n_moved = scratch.keep_measured(
            candidates.groupBy(
                *_CALL_KEYS, array_contains(path, call).alias("circular")
            )
            .agg(F.max(struct("anchor", "depth", "is_known", "path")).alias("best"))
            .select(*_CALL_KEYS, "circular", "best.*"),
            count_if(~col("circular") & ~col("is_known")),
        )
        cyclic_paths = best.filter("circular")
        moves = best.filter("NOT circular").drop("circular")
        cycles.append(
            cyclic_paths.select("conv", explode(cycle).alias("call"), "circular")
        )
        if not n_moved:
            return [moves.select(*_CALL_KEYS, "anchor", "depth"), *cycles]
        candidates = moves.withColumn("is_known", lit(True)).unionByName(
            _propagate_moves(edges, moves)
        )


def _propagate_moves(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """Propagate each call's move to its dependents and to the calls anchored to it.

    The latter is pointer jumping: it doubles the distance covered per iteration along a chain
    logged in reverse order.
    """
    frontier = moves.filter("NOT is_known").selectExpr(
        "conv",
        "call AS needed",
        "anchor",
        "depth + 1 AS depth",
        "array_append(path, call) AS path",
    )
    steps = (
        edges.join(frontier, ["conv", "needed"]).filter("call <= anchor").drop("needed")
    )
    anchors = moves.filter("anchor > call").selectExpr(
        "conv", "call AS anchor", "anchor AS next_anchor", "depth AS anchor_depth"
    )
    jumps = moves.join(anchors, ["conv", "anchor"]).selectExpr(
        *_CALL_KEYS, "next_anchor AS anchor", "anchor_depth + depth AS depth", "path"
    )
    return steps.unionByName(jumps).withColumn("is_known", lit(False))


def _split_conversations(
    messages: DataFrame, turns: DataFrame, limit: int, scratch: Scratch
) -> DataFrame:
    """Split conversations every ``limit`` messages. Only oversized ones need row numbering."""
    oversized, n_oversized = scratch.keep_measured(
        turns.groupBy("conv").count().filter(col("count") > limit).select("conv"),
        count("*"),
    )
    if not n_oversized:
        return messages.withColumn("part", lit(0))
    deduplicated = messages.join(oversized, "conv", "left_semi").dropDuplicates(
        ["conv", "order"]
    )
    numbered = number_rows(deduplicated, ["conv", "order"], "number", 0, scratch)
    offsets = numbered.groupBy("conv").agg(F.min("number").alias("first"))
    chunked = numbered.join(offsets, "conv").withColumn(
        "part", expr(f"(number - first) div {limit}")
    )
    return union_all(
        [
            messages.join(oversized, "conv", "left_anti").withColumn("part", lit(0)),
            chunked,
        ]
    )


def _serialise(key: tuple, turns: Rows) -> Rows:
    messages, previous_order = [], None
    for order, role, text, tool, problems in turns:
        if order != previous_order:
            extra_fields = {"problems": problems} if problems else {}
            messages.append(_build_message(role, text, tool) | extra_fields)
        previous_order = order
    problem_types = {
        problem.split()[0]
        for message in messages
        for problem in message.get("problems", ())
    }
    n_calls = sum("tool_call" in message for message in messages)
    transcript = canonical_json({"messages": messages})
    yield key[0]["id"], key[1], len(messages), n_calls, sorted(
        problem_types
    ), transcript


def _build_message(role: str | None, text: str, tool: str | None) -> dict[str, Any]:
    payload = _parse_payload(role, text)
    if payload is None:
        return {"role": role, "content": text}
    if role == CALL:
        return {"role": "assistant", "tool_call": payload}
    result = {
        "tool_call_id": payload["id"],
        "name": tool,
        "content": payload["content"],
    }
    return {"role": role, **result}
