"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from starline.functions.calendar import MICROS_PER_SECOND


def assign_session_ids(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Add a per-key session id, ``run``, that increments after a gap over ``max_gap_seconds``.

    Pre-aggregate events to one interval per ``time_slot`` of ``max_gap_seconds``. Events in a slot
    always share a session, and this bounds the intervals per key by the number of time slots,
    regardless of the event count.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(unix_micros(end)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros(start) - prev_max_end > max_gap_seconds * MICROS_PER_SECOND
    )
    session_id = count_if("opens_run").over(window)
    return (
        intervals.withColumn("opens_run", is_new_session)
        .withColumn("run", session_id)
        .drop("opens_run")
    )
