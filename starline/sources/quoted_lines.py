"""Putting CSV records with quoted line breaks together again, without giving up file splits.

Whether a line starts inside quotes depends on all lines before it in its file. But each line only
maps one state to another, and such maps compose. So every block of lines is scanned for both states
that it might start in, and a second scan, over a row per block, tells which of the two applies.
Lines are then gathered into records only in the blocks where some record has more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starline.functions.cells import has_unclosed_quote

# A block is a run of up to 2 ** _BLOCK_BITS lines of one split.
_BLOCK_BITS = 10
_BLOCK_KEY = ["file", "split", "block"]
_STATES = ("from_outside", "from_inside")


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Turn the ``line`` column of files that were cut at line feeds into one of whole records.

    Other columns must be the same throughout a file. A record loses the carriage return that ends
    it, and keeps those within it.
    """
    line = col("line")
    block = shiftright("place", _BLOCK_BITS)
    others = [name for name in lines.columns if name != "line"]
    placed = lines.withColumns(
        {
            "file": xxhash64("_metadata.file_path"),
            "split": col("_metadata.file_block_start"),
            "place": monotonically_increasing_id(),
        }
    )
    # All steps below need the same columns of this shuffle, so they share it and its one scan.
    dealt = placed.repartition("file", "split", block).withColumn("block", block)
    steps = {
        "from_outside": has_unclosed_quote(line),
        "from_inside": has_unclosed_quote(concat(lit('"'), line)),
    }
    in_block = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    in_file = Window.partitionBy("file").orderBy("split", "block")
    ends = (
        _compose_transitions(dealt.withColumns(steps), in_block)
        .groupBy(*_BLOCK_KEY, *others)
        .agg(
            *(max_by(state, "place").alias(state) for state in _STATES),
            *(count_if(~col(state)).alias(f"records_{state}") for state in _STATES),
            bool_or("from_outside").alias("leaves_open"),
        )
    )
    broken = (
        _compose_transitions(ends, in_file)
        .withColumn("starts_inside", lag("from_outside", 1, False).over(in_file))
        .withColumn(
            "earlier",
            _exclusive_prefix_sum(_select_by_start_state("records_"), in_file),
        )
        .filter("starts_inside OR leaves_open")
        .select(*_BLOCK_KEY, "starts_inside", "earlier")
    )
    marked = dealt.join(broken, _BLOCK_KEY, "left")
    is_broken = isnotnull("earlier")
    scanned = _compose_transitions(
        marked.filter(is_broken).withColumns(steps), in_block
    )
    counted = scanned.withColumns(
        {
            f"records_{name}": _exclusive_prefix_sum((~col(name)).cast("int"), in_block)
            for name in _STATES
        }
    )
    record = (col("earlier") + _select_by_start_state("records_")).alias("record")
    parts = sort_array(collect_list(struct("split", "place", line)))["line"]
    whole = _strip_trailing_cr(array_join(parts, "\n")).alias("line")
    records = counted.groupBy("file", record, *others).agg(whole)
    unbroken = marked.filter(~is_broken).withColumn("line", _strip_trailing_cr(line))
    return unbroken.select(*lines.columns).unionByName(records.select(*lines.columns))


def _strip_trailing_cr(record: Column) -> Column:
    return regexp_replace(record, r"\r\z", "")


def _compose_transitions(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """From where each step ends, for either start, to where all steps up to and including it do.

    A step keeps the state, flips it, or sets it; so what counts is the flips since the last set.
    """
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    outside, inside = map(col, _STATES)
    flipped = col("flipped")
    last_set = last(when(outside == inside, outside != flipped), True).over(so_far)
    flips = count_if(outside & ~inside).over(so_far)
    return steps.withColumn("flipped", flips % 2 == 1).withColumns(
        {
            state: coalesce(last_set, lit(state == "from_inside")) != flipped
            for state in _STATES
        }
    )


def _exclusive_prefix_sum(value: Column, order: WindowSpec) -> Column:
    return F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, 0)) - value


def _select_by_start_state(prefix: str) -> Column:
    from_outside, from_inside = (col(prefix + state) for state in _STATES)
    return when(col("starts_inside"), from_inside).otherwise(from_outside)
