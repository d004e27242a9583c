"""Strict parsing and formatting of client ISO timestamps and backup timestamp strings.

Spark's cast is both too lenient (``2021``, ``2021-3-4``) and too strict (``08:30+01:00``), so
a regex validates the format and the cast only validates the calendar date and offset range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    octet_length,
    overlay,
    replace,
    substring,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r":[0-5]\d"
_FRACTION = r"(?:\.\d{3}|\.\d{6})?"
_OFFSET = rf"[+-]\d\d{_MINUTE_OR_SECOND}"

ISO_TIME = rf"(?s)\A{_DATE}(?:.{_HOUR}(?:{_MINUTE_OR_SECOND}(?:{_MINUTE_OR_SECOND}{_FRACTION})?)?(?:{_OFFSET}(?:{_MINUTE_OR_SECOND})?)?)?\z"
BACKUP_TIME = (
    rf"\A{_DATE}T{_HOUR}{_MINUTE_OR_SECOND}{_MINUTE_OR_SECOND}(?:\.\d{{6}})?{_OFFSET}\z"
)
# Fast path: common ISO formats can be cast directly, at half the cost.
_FULL_ISO_TIME = rf"\A{_DATE}[T ]{_HOUR}{_MINUTE_OR_SECOND}{_MINUTE_OR_SECOND}{_FRACTION}(?:Z|{_OFFSET})?\z"


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[*HH[:MM[:SS[.fff[fff]]]][±HH:MM[:SS]]]``; return null otherwise.

    ``*`` is any single character, ``Z`` means ``+00:00``, and the offset defaults to UTC.
    """
    normalised = replace(text, lit("Z"), lit("+00:00"))
    with_seconds = (
        when(octet_length(text) == 10, concat(text, lit("T00:00:00")))
        .when(
            substring(normalised, 14, 1) != ":",
            overlay(normalised, lit(":00:00"), 14, 0),
        )
        .when(
            substring(normalised, 17, 1) != ":", overlay(normalised, lit(":00"), 17, 0)
        )
        .otherwise(normalised)
    )
    canonical = when(normalised.rlike(ISO_TIME), overlay(with_seconds, lit("T"), 11))
    return (
        when(text.rlike(_FULL_ISO_TIME), text)
        .otherwise(canonical)
        .try_cast("timestamp")
    )


def format_iso_time(instant: Column) -> Column:
    """Format a timestamp so it round-trips through ``parse_iso_time`` to the microsecond."""
    return date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def format_backup_time(instant: Column) -> Column:
    """Spell an instant as text backups do, with both zone marks: ``2021-06-15T08:30:00+00:00Z``."""
    text = date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00Z'")
    return replace(text, lit(".000000"), lit(""))


def parse_backup_time(text: Column) -> Column:
    """Parse a backup timestamp with microsecond precision; return null if it is invalid."""
    normalised = replace(text, lit("Z"), lit(""))
    return when(normalised.rlike(BACKUP_TIME), normalised.try_cast("timestamp"))
