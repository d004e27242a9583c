"""JSON helpers for tool calls: strict parsing, canonical serialisation and schema validation."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from math import isfinite
from typing import Any

Schema = Mapping[str, Any]

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each single-value JSON Schema keyword to the type it applies to and its predicate.
_ASSERTIONS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_KEYWORDS = {
    *_ASSERTIONS,
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "title",
    "description",
    "default",
    "examples",
}


def read_json(text: str) -> Any:
    """Parse strict JSON, normalising ``2.0`` to 2. Raise ``ValueError`` on invalid input."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        # Reject lone surrogates, which are valid JSON escapes but cannot be encoded as UTF-8.
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical_json(value: Any) -> str:
    """Serialise to compact JSON with keys sorted by code point and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def find_references(value: Any) -> set[str]:
    """Return the ids of all calls whose results ``value`` references through ``{"$ref": id}``."""
    call_ids, stack = set(), [value]
    while stack:
        value = stack.pop()
        if _is_reference(value):
            call_ids.add(value["$ref"])
        elif isinstance(value, (dict, list)):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return call_ids


def check_schema(schema: Schema | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def violations(value: Any, schema: Schema | bool, path: str = "$") -> Iterator[str]:
    """Yield violations as ``<path>: <keyword>``. References pass because they resolve later."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        _matches_type(value, json_type)
        for json_type in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path}: enum"
    for keyword, (json_type, predicate) in _ASSERTIONS.items():
        if (
            keyword in schema
            and _matches_type(value, json_type)
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    if isinstance(value, dict):
        yield from (
            f"{path}.{k}: required"
            for k in schema.get("required", ())
            if k not in value
        )
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(key, additional_schema)
            yield from violations(value[key], subschema, f"{path}.{key}")


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _matches_type(value: Any, json_type: str) -> bool:
    return type(value) in _TYPES[json_type]


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )
