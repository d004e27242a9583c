"""Tests for scalar parsing functions on handwritten and generated inputs."""

import csv
from datetime import datetime, timezone
from itertools import product
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json, transform

from starline.functions.cells import split_cells, unquote, whole_number
from starline.functions.free_form_times import parse_free_form_time
from starline.functions.json_values import json_whole_number
from starline.functions.timestamps import (
    format_backup_time,
    parse_backup_time,
    parse_iso_time,
)
from tests.support import models
from tests.support.awkward import INVALID_TIMES, VALID_TIMES
from tests.support.data import tuples, utc


def evaluate(spark, column_fn, values):
    """Apply a column function to each value and return the results keyed by input value."""
    df = spark.createDataFrame(pa.table({"value": list(values)})).repartition(2)
    return dict(tuples(df.select("value", column_fn(col("value")))))


def mutations(texts, alphabet, count):
    """Yield fuzzed strings by inserting, replacing or deleting one character, or truncating."""
    rng = Random(0)
    for text in rng.choices(texts, k=count):
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *alphabet]) + text[
            pos + rng.choice([0, 1, 99]) :
        ]


def test_iso_timestamp_parsing_matches_reference_model(spark):
    texts = {
        *VALID_TIMES,
        *INVALID_TIMES,
        *mutations(VALID_TIMES, "0123459:+-.TZ \n", 5000),
    }
    assert evaluate(spark, parse_iso_time, texts) == {
        t: models.iso_time(t) for t in texts
    }


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1, 1, 2), timezones=st.just(timezone.utc)), min_size=50
    )
)
def test_backup_timestamps_round_trip_with_microsecond_precision(spark, timestamps):
    round_tripped = evaluate(
        spark, lambda t: parse_backup_time(format_backup_time(t)), timestamps
    )
    assert round_tripped == {timestamp: timestamp for timestamp in timestamps}


def test_csv_parsing_matches_stdlib_for_all_short_lines(spark):
    lines = [
        "".join(line) for size in range(1, 8) for line in product('a,"\\', repeat=size)
    ]
    cells = evaluate(spark, lambda line: transform(split_cells(line), unquote), lines)
    assert cells == {line: next(csv.reader([line])) for line in lines}


def test_parses_very_long_quoted_cell(spark):
    line = '1,"' + 'a"",' * 200_000 + '",2'
    cells = evaluate(spark, lambda line: transform(split_cells(line), unquote), [line])
    assert cells[line] == ["1", 'a",' * 200_000, "2"]


def test_parses_integers_from_csv_cells(spark):
    expected = {"7": 7, " +007.00 ": 7, "-0": 0}
    expected |= {f"{limit}.0": limit for limit in (-(2**63), 2**63 - 1)}
    expected |= dict.fromkeys(
        ["7.", ".0", "7.5", "1e2", "\t7", "7\n", "- 7", "٧", f"{2**63}"]
    )
    expected[" "] = None
    assert evaluate(spark, whole_number, expected) == expected


def test_parses_integers_from_json(spark):
    expected = {"7": 7, "70.00": 70, "7e1": 70, "-0.0": 0, f"{2**63 - 1}.0": 2**63 - 1}
    expected |= dict.fromkeys(
        ["7.5", "7e-1", f"{2**63}", f"{2**63}e0", "1e400", '"7"', "true"]
    )
    assert (
        evaluate(spark, lambda t: json_whole_number(parse_json(t)), expected)
        == expected
    )


FREE_FORM_TIMES = {
    "1999-01-08": [
        "January 8, 1999",
        "1/8/1999",
        "01/08/99",
        "1999-Jan-08",
        "Jan-08-1999",
        "08-Jan-99",
        "8jan1999",
        "19990108",
        "990108",
        "1999.008",
        "J2451187",
        " 1999-1-8 ",
        "1999/01/08",
        "Friday, 8 JANUARY 1999",
        "1999-01-07 24:00",
        "1999-01-07 23:59:60",
        "1/8/99 12 AM",
    ],
    "2021-03-04T17:06": [
        "2021-03-04T17:06:00z",
        "2021-03-04T17:06:00 UTC",
        "2021-03-04 19:06+0200",
        "2021-03-04 09:06-8",
        "20210304T170600Z",
        "20210304 1706",
        "3/4/21 5:06pm",
        "March 4, 2021 12:06 PM EST",
        "Thu, 04 Mar 2021 22:36:00 +05:30",
        "Thu Mar 4 09:06:00 PST 2021",
        "2021-03-04 11:06 America/Chicago",
        "on March 4, 2021 AD at 17:06 (UTC)",
        "6:06 PM March 4, 2021 CET",
        "17:06:00 2021-03-04",
        "2021-03-04 14:06 UTC+3",
        "2021-03-04 12:06 EST5EDT",
        "2021-03-04 12:06 america/new_york",
        "2021-03-05 02:06 Japan",
        "2021-03-04 9:06-800",
        "Thu Mar  4 13:36:00 -3:30 2021",
        "Thu Mar 4 18:06:00 Europe/Berlin 2021",
        "Thu Mar 4 5:06:00 PM 2021Z",
    ],
    # An ambiguous local time (DST overlap) and a nonexistent one (DST gap).
    "2021-11-07T06:30": ["2021-11-07 01:30 America/New_York"],
    "2021-03-14T07:30": ["2021-03-14 02:30 America/New_York"],
    "2021-09-30T10:36:00.25": [
        "Sept 30 2021 10:36:00.25",
        "2021-9-30 12:36:00.2499999 CEST",
    ],
    "1970-01-01": ["epoch", "1/1/70", "1970-01-01 allballs"],
    "2069-01-01": ["1/1/69"],
}
NO_TIMES = [
    "now",
    "9999",
    "20:46:25",
    "13/1/2021",
    "2021-02-30",
    "2021.366",
    "Marsh 4 2021",
    "0000-01-01",
    "2021-03-04 24:01",
    "2021-03-04 13:00 PM",
    "2021-03-04 10:00 XYZ",
    "2021-03-04 10:00 No/Where",
    "2019-04-10T12:53:43+00:00Z",
    "|2021|3|4|",
    "",
]


def test_parses_free_form_timestamps(spark):
    expected = {
        text: utc(ts) for ts, texts in FREE_FORM_TIMES.items() for text in texts
    }
    expected |= dict.fromkeys(NO_TIMES) | {
        text: models.iso_time(text) for text in VALID_TIMES
    }
    assert evaluate(spark, parse_free_form_time, expected) == expected


def test_fuzzed_free_form_timestamps_do_not_raise(spark):
    texts = set(mutations(sum(FREE_FORM_TIMES.values(), []), "0099:+-./;|$ jT", 5000))
    assert evaluate(spark, parse_free_form_time, texts).keys() == texts
