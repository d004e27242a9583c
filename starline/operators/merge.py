"""Compare and merge two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starline.functions.rules import all_labels

# Bloom filter sizing: the maximum number of 64-bit words, and the bits each id sets in its word.
_FILTER_WORDS = 2**20
_BITS_PER_ID = 3


def pack_as_struct(
    rows: DataFrame, alias: str, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Select the key and a struct of ``columns``; after an outer join, null marks a missing row."""
    return rows.select(key, struct(*columns).alias(alias))


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated fields that differ between two structs; empty if none do."""
    return all_labels(
        {name: ~equal_null(f"{left}.{name}", f"{right}.{name}") for name in columns}
    )


def unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two tables, with ``surplus`` as left minus right."""
    signed = left.withColumn("sign", lit(1)).unionByName(
        right.withColumn("sign", lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("sign").alias("surplus"))
    return count_diffs.filter(col("surplus") != 0)


def latest_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, reduced map-side to handle hot keys."""
    value_columns = [name for name in rows.columns if name != key]
    latest = rows.groupBy(key).agg(
        max_by(struct(*value_columns), order_by).alias("newest")
    )
    return latest.select(key, "newest.*")


def split_by_ids(
    rows: DataFrame, wanted: DataFrame, words: int = _FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``id`` may be in ``wanted`` and definite non-matches.

    ``rows`` is not shuffled. Only a Bloom filter of at most ``words`` rows is broadcast, regardless
    of the size of ``wanted``. False positives increase as the filter fills up, so the caller must
    follow with an exact join on the candidates.
    """
    id_hash = xxhash64(col("id").cast("long"))
    one = lit(1).cast("long")
    word_index = pmod(shiftright(id_hash, 6 * _BITS_PER_ID), lit(words))
    bit_offsets = [
        shiftright(id_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_ID)
    ]
    bits = [call_function("shiftleft", one, offset) for offset in bit_offsets]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = wanted.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    probed = rows.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    may_match = equal_null(col("bits").bitwiseAND(mask), mask)
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def left_join_by_id(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join ``lookup`` on ``id``, using a Bloom filter to shuffle only possible matches."""
    candidates, unmatched = split_by_ids(rows, lookup)
    return candidates.join(lookup, "id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def upsert(current: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Replace rows that match ``incoming`` on ``key``, insert new rows and keep the rest."""
    return current.join(incoming, key, "left_anti").unionByName(
        incoming, allowMissingColumns=True
    )


def filter_unprocessed(
    rows: DataFrame, ledger: DataFrame | None, key: str, *extra_keys: str
) -> DataFrame:
    """Return rows whose keys are not in the ledger of processed keys, or all if it is None.

    Only ledger entries between the min and max ``key`` of ``rows`` are read. Keys mostly increase
    over time, so Parquet statistics skip older data and the join is often avoided entirely.
    For a composite key, the ledger is first semi-joined on ``key`` alone.
    """
    if ledger is None:
        return rows
    entries = entries_between(ledger, key, *rows.agg(F.min(key), F.max(key)).first())
    if entries is None:
        return rows
    if extra_keys:
        entries = entries.join(rows.select(key), key, "left_semi")
    return rows.join(entries, [key, *extra_keys], "left_anti")


def entries_between(
    ledger: DataFrame, key: str, low: Any, high: Any
) -> DataFrame | None:
    """Return the ledger entries within an inclusive key range, or None if there are none."""
    entries = ledger.filter(col(key).between(low, high))
    return None if entries.isEmpty() else entries
