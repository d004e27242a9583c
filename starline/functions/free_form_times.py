"""Parse free-form timestamps using SQL ``timestamptz`` input rules.

A timestamp is a date followed by an optional time and zone. Numeric dates are month-first unless
they start with the year, and two-digit years map to 1970-2069. Relative values (``now``,
``today``) are rejected to keep loads deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    from_utc_timestamp,
    greatest,
    length,
    lit,
    lower,
    make_date,
    pmod,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    timestamp_add,
    transform,
    translate,
    try_make_timestamp_ntz,
    when,
)

from starline.functions.calendar import MICROS_PER_SECOND, SECONDS_PER_DAY
from starline.functions.timestamps import parse_iso_time

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Time zone abbreviations by fixed UTC offset, in ascending offset order.
ZONE_OFFSETS = {
    "-10:00": "HST TAHT",
    "-09:00": "AKST",
    "-08:00": "AKDT PST",
    "-07:00": "MST PDT",
    "-06:00": "CST MDT",
    "-05:00": "CDT COT EST PET",
    "-04:00": "AST BOT CLT EDT VET",
    "-03:30": "NST",
    "-03:00": "ADT ART BRT CLST UYT",
    "-02:30": "NDT",
    "-02:00": "BRST",
    "+00:00": "GMT UCT UT UTC WET Z ZULU",
    "+01:00": "BST CET MET MEZ WAT WETDST",
    "+02:00": "CEST CETDST EET IST MEST MESZ METDST SAST",
    "+03:00": "EAT EEST EETDST IDT MSK",
    "+03:30": "IRT",
    "+04:00": "MSD MUT RET SCT",
    "+04:30": "AFT",
    "+05:00": "MVT PKT UZT",
    "+05:45": "NPT",
    "+06:00": "ALMT BDT BTT",
    "+06:30": "MMT",
    "+07:00": "ICT",
    "+08:00": "AWST BNT CCT HKT MYT PHT SGT",
    "+09:00": "JST KST",
    "+09:30": "ACST",
    "+10:00": "AEST PGT",
    "+10:30": "ACDT",
    "+11:00": "AEDT",
    "+12:00": "FJT NZST NZT",
    "+13:00": "NZDT TOT",
}

_MONTH = "(?:" + "|".join([*MONTHS, "sept", *(name[:3] for name in MONTHS)]) + ")"
_WEEKDAY = "(?:(?:sun|mon|tues|wednes|thurs|fri|satur)day|sun|mon|tues?|weds?|thu(?:rs?)?|fri|sat)"
_DATE_SEPARATOR = "[-/. ]"
_DATE_END = r"(?![\d:])"
_UNIX_EPOCH_JULIAN_DAY = 2_440_588

# Regex rewrites, applied in order, that normalise each format to "year|month|day|time and zone".
# The first matching date rule prepends a pipe, which prevents later date rules from matching.
_REWRITES = (
    (r"\|", "?"),
    (r"\b(?:at|on|ad)\b", " "),
    (r"[\s,()]+", " "),
    (rf"\A ?(?:{_WEEKDAY} )?| \z", ""),
    (r"\Aepoch\z", "1970-01-01"),
    (r"\ballballs\z", "00:00 UTC"),
    # Time before the date: 5:06 PM March 4 2021.
    (r"\A(\d\d?:[\d:.]+(?: ?[ap]m)?) (\w+[-/. ]\w+[-/. ]\d+)", "$2 $1"),
    # Year after the time: Mar 4 05:06:07 EST 2021.
    (rf"\A({_MONTH} \d\d?) (\d\d?:\S+(?: [a-z+-]\S*){{0,2}}) (\d{{4}}) ?", "$1 $3 $2 "),
    (
        rf"\A(\d{{4}}){_DATE_SEPARATOR}(\d\d?|{_MONTH}){_DATE_SEPARATOR}(\d\d?){_DATE_END}",
        "|$1|$2|$3|",
    ),
    (
        rf"\A(\d\d?|{_MONTH}){_DATE_SEPARATOR}(\d\d?){_DATE_SEPARATOR}(\d{{4}}|\d\d){_DATE_END}",
        "|$3|$1|$2|",
    ),
    (
        rf"\A(\d\d?){_DATE_SEPARATOR}?({_MONTH}){_DATE_SEPARATOR}?(\d{{4}}|\d\d){_DATE_END}",
        "|$3|$2|$1|",
    ),
    (rf"\A(\d{{4}}|\d\d)(\d\d)(\d\d){_DATE_END}", "|$1|$2|$3|"),
    # Day-of-year dates leave the month empty; Julian days also leave the year empty.
    (rf"\A(\d{{4}})[-.](\d{{3}}){_DATE_END}", "|$1||$2|"),
    (rf"\Aj(\d{{7}}){_DATE_END}", "|||$1|"),
    # Times without colons: 050607, 0506 and 5 PM.
    (r"\|[ t](\d\d)(\d\d)(\d\d)(?!\d)", "| $1:$2:$3"),
    (r"\|[ t](\d\d)(\d\d)(?!\d)", "| $1:$2"),
    (r"\| (\d\d?) ?([ap]m)\b", "| $1:00 $2"),
)
_FIELDS = ("year", "month", "day", "hour", "minute", "second", "half", "zone")
_CANONICAL = (
    r"(?i)\A\|(\d*)\|(\w*)\|(\d+)\|"
    r"(?:[ t](\d\d?):([0-5]?\d)(?::((?:[0-5]?\d|60)(?:\.\d+)?))?(?: ?([ap]m)\b)?)?"
    r" ?((?:utc|gmt)?[+-]\d\d?(?::?\d\d){0,2}|[a-z]\w*(?:-[a-z]+|(?:/[\w+-]+){0,2}))? ?\z"
)


def parse_free_form_time(text: Column) -> Column:
    """Parse a timestamp in ISO or another supported format; return null if unsupported or invalid.

    The regex rewrites only run for values that fail ISO parsing.
    """
    canonical = text
    for pattern, replacement in _REWRITES:
        canonical = regexp_replace(canonical, f"(?i){pattern}", replacement)
    group_refs = ";".join(f"${index}" for index in range(1, len(_FIELDS) + 1))

    def split_fields(normalised: Column) -> Column:
        fields = split(regexp_replace(normalised, _CANONICAL, group_refs), ";")
        return when(normalised.rlike(_CANONICAL), fields)

    return coalesce(
        parse_iso_time(text), _apply(_apply(canonical, split_fields), _build_timestamp)
    )


def _apply(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _build_timestamp(fields: Column) -> Column:
    parts = {name: fields[index] for index, name in enumerate(_FIELDS)}
    date = _build_date(parts["year"], parts["month"], parts["day"].try_cast("int"))
    micros = _micros_of_day(
        parts["hour"], parts["minute"], parts["second"], parts["half"]
    )
    local_ts = timestamp_add("MICROSECOND", micros, date.cast("timestamp_ntz"))
    return _apply(
        struct(local_ts.alias("clock"), _normalise_zone(parts["zone"]).alias("zone")),
        _resolve_local_time,
    )


def _resolve_local_time(local: Column) -> Column:
    """Convert a local time and zone to an instant, choosing the later one in a DST overlap.

    Spark's cast returns the earlier instant. The later one uses the next day's UTC offset.
    """
    zone = local["zone"]
    local_ts = local["clock"].cast("timestamp")

    def resolve_overlap(earlier_ts: Column) -> Column:
        next_day = timestamp_add("DAY", lit(1), earlier_ts)
        candidate_ts = local_ts - (from_utc_timestamp(next_day, zone) - next_day)
        resolved_ts = greatest(
            earlier_ts,
            when(from_utc_timestamp(candidate_ts, zone) == local_ts, candidate_ts),
        )
        return when(F.year(earlier_ts).between(1, 9999), resolved_ts)

    return _apply(
        concat(local_ts.cast("string"), lit(" "), zone).try_cast("timestamp"),
        resolve_overlap,
    )


def _build_date(year_text: Column, month_text: Column, day: Column) -> Column:
    raw_year = year_text.try_cast("int")
    century = when(length(year_text) > 2, 0).when(raw_year < 70, 2000).otherwise(1900)
    year = when(year_text != "0000", raw_year + century)
    month = coalesce(
        *(
            when(month_text.rlike(f"(?i)^{name[:3]}"), n)
            for n, name in enumerate(MONTHS, 1)
        ),
        month_text.try_cast("int"),
    )
    ordinal_date = date_add(make_date(year, lit(1), lit(1)), day - 1)
    return (
        when(year_text == "", date_from_unix_date(day - _UNIX_EPOCH_JULIAN_DAY))
        .when(month_text == "", when(F.year(ordinal_date) == year, ordinal_date))
        .otherwise(try_make_timestamp_ntz(year, month, day, *[lit(0)] * 3).cast("date"))
    )


def _micros_of_day(
    hour_text: Column, minute: Column, second: Column, am_pm: Column
) -> Column:
    """Return microseconds since midnight, up to 24:00:00 inclusive. Leap seconds roll over."""
    raw_hour = coalesce(hour_text.try_cast("int"), lit(0))
    pm_offset = when(am_pm.rlike("(?i)p"), 12).otherwise(0)
    hour = when(am_pm == "", raw_hour).when(
        raw_hour <= 12, pmod(raw_hour, lit(12)) + pm_offset
    )
    seconds = (
        hour * 3600
        + coalesce(minute.try_cast("int"), lit(0)) * 60
        + coalesce(second.try_cast("decimal(8,6)"), lit(0))
    )
    return when(seconds <= SECONDS_PER_DAY, (seconds * MICROS_PER_SECOND).cast("long"))


def _normalise_zone(zone: Column) -> Column:
    """Normalise a zone to an offset or region id (e.g. ``Europe/Paris``) for Spark's cast."""
    abbreviations = [
        when(zone.rlike(f"(?i)^(?:{names.replace(' ', '|')})$"), offset)
        for offset, names in ZONE_OFFSETS.items()
    ]
    # An offset after a zone name uses the inverted POSIX sign convention: UTC+3 is -03:00.
    inverted_offset = translate(substr(zone, lit(4)), "+-", "-+")
    return coalesce(
        when(zone == "", "+00:00"),
        when(zone.rlike("^[+-]"), _normalise_offset(zone)),
        when(zone.rlike("(?i)^(?:utc|gmt)[+-]"), _normalise_offset(inverted_offset)),
        *abbreviations,
        _resolve_zone_id(zone),
    )


def _normalise_offset(text: Column) -> Column:
    """Zero-pad an offset's hour (``-800`` to ``-0800``); return null for 16 hours or more."""
    padded = regexp_replace(text, r"(?<=^[+-])(?=\d(?::?\d\d)*$)", "0")
    return when(substring(padded, 2, 2) < "16", padded)


def _resolve_zone_id(name: Column) -> Column:
    """Look up a zone name case-insensitively and return the matching JVM zone id."""
    zone_ids = _available_zone_ids()
    position = F.position(
        concat(lit(" "), lower(name), lit(" ")), lit(zone_ids.lower())
    )
    return when(position > 0, substr(lit(zone_ids), position + 1, length(name)))


@cache
def _available_zone_ids() -> str:
    java = SparkSession.active()._jvm.java
    return f" {java.lang.String.join(' ', java.time.ZoneId.getAvailableZoneIds())} "
