"""Exact fallback parser for the few request bodies that Spark's JSON parser rejects or rounds.

Spark limits nesting depth and the length of strings, keys and numbers, parses exponents and long
numbers as doubles, and replaces unpaired surrogates. These inputs are all valid JSON and often
occur in fields that are not used anyway.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import Any
from uuid import uuid4

from pyspark.sql import Column

from starline.schema import MAX_ID, TABLES

# Strings are stored in ``text``; other values are reduced to a short equivalent in ``json``.
EXACT_REQUEST = (
    "struct<table: string, records: array<struct<source: string, "
    "fields: map<string, struct<text: string, json: string>>>>>"
)

_COLUMNS = {column for spec in TABLES for column in spec.columns}


@dataclass(frozen=True)
class _Number:
    spelling: str

    def whole_value(self) -> int | None:
        if not self.spelling.lower().partition("e")[0].strip("-0."):
            return 0
        try:
            value = Decimal(self.spelling)
        except InvalidOperation:
            return None
        is_valid_integer = (
            -MAX_ID - 1 <= value <= MAX_ID and value == value.to_integral_value()
        )
        return int(value) if is_valid_integer else None


def may_lose_precision(body: Column) -> Column:
    """Check whether JSON text contains an exponent, a very long number or an escaped surrogate."""
    return body.rlike(r"\d(?:[eE][-+]?\d++\s*+[,}\]]|[\d.]{37})") | body.rlike(
        r"\\u[dD][89a-fA-F]"
    )


def read_request(body: bytes | None) -> tuple | None:
    """Parse a request body into the ``EXACT_REQUEST`` schema; return None if it is malformed."""
    if body is None:
        return None
    try:
        document = json.loads(
            body.decode(),
            parse_int=_Number,
            parse_float=_Number,
            parse_constant=_reject_constant,
        )
        match document:
            case {"table": str(table), "data": list(data)} if all(
                type(r) is dict for r in data
            ):
                return _sanitize_utf8(table), [
                    (_serialise_record(record), _fields(record)) for record in data
                ]
    except (ValueError, RecursionError):
        pass
    return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _sanitize_utf8(text: str, errors: str = "replace") -> str:
    return text.encode(errors=errors).decode()


def _serialise_record(record: dict[str, Any]) -> str:
    """Serialise a record to JSON, using sentinel-wrapped strings to preserve numbers exactly."""
    sentinel = uuid4().hex
    text = json.dumps(
        record,
        separators=(",", ":"),
        default=lambda n: sentinel + n.spelling + sentinel,
    )
    return text.replace(f'"{sentinel}', "").replace(f'{sentinel}"', "")


def _fields(record: dict[str, Any]) -> list[tuple[str, tuple[str | None, str | None]]]:
    def encode_field(key: str, value: Any) -> tuple[str | None, str | None]:
        if isinstance(value, str):
            return _sanitize_utf8(value) if key in _COLUMNS else "", None
        int_value = value.whole_value() if isinstance(value, _Number) else None
        return None, (
            "null"
            if value is None
            else "false" if int_value is None else str(int_value)
        )

    fields = {
        _sanitize_utf8(key, "backslashreplace"): encode_field(key, v)
        for key, v in record.items()
    }
    return list(fields.items())
