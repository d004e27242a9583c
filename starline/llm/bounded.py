"""Size-checked broadcasts and bounded samples: the only ways rows may be sent to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from starline.operators.groups import salted_join, salts_in_group

BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the threshold; larger tables are shuffled."""
    return broadcast(table) if n_bytes <= BROADCAST_BYTES else table


def skew_safe_lookup(
    rows: DataFrame, table: DataFrame, n_bytes: int, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table of ``n_bytes``, unique on ``key``, handling key skew.

    A small table is broadcast to avoid shuffling ``rows``. Otherwise the join key is salted
    using the ``salt_by`` column.
    """
    if n_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, "left")
    salts_df = rows.groupBy(key).agg(salts_in_group(salt_by))
    return salted_join(rows, table.join(salts_df, key), [key], salt_by, "left")


def bounded_sample(rows: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """Deterministically sample at most ``size`` of ``total`` rows by hashing ``key``.

    Filtering first leaves about ``size`` rows across all partitions, whereas a top-k alone
    would fetch that many from each partition.
    """
    key_hash = xxhash64(lit("sample"), key)
    return (
        rows.filter(pmod(key_hash, lit(max(total, 1))) < size)
        .orderBy(key_hash)
        .limit(size)
    )
