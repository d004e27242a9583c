"""Weighted mixing of data sources with exact word budgets.

Each source's documents are ordered by a pseudo-random hash key. The mixture includes a number of
full passes (epochs) over the source, then a partial epoch that ends at the word where its budget
runs out. Prefix sums over document sizes locate that cutoff, so the texts are never sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from starline.llm.bounded import skew_safe_lookup
from starline.llm.text import count_words, first_words, text_or_empty
from starline.operators.numbering import number_rows
from starline.sources.scratch import Scratch

# Keys are uniform, so their leading bits split a source of any size into 4,096 balanced ranges.
_RANGE_BITS = 12
_RANGE = ["origin", "range"]
_BYTES_PER_CUTOFF = 96


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. ``cuts`` has one row per source with the cutoff of its last epoch."""

    docs: DataFrame
    sized: DataFrame
    cuts: DataFrame
    cuts_bytes: int
    seed: int

    def allocation(self) -> DataFrame:
        """Return each input row's ``size``, source size, source ``target`` and words ``taken``."""
        size = col("size")
        last_epoch_words = (
            when(_before_cutoff(), size)
            .when(_at_cutoff(), col("cut_words"))
            .otherwise(0)
        )
        return self._with_cut(self.sized).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("epochs") * size + last_epoch_words).alias("taken"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that includes it, with a zero-based ``epoch``.

        In each source, the text at the cutoff is truncated to fit the remaining word budget.
        """
        keyed_docs = self.docs.filter(text_or_empty().rlike(r"\S")).select(
            struct("*").alias("doc"), _source_key(), _sampling_key(self.seed)
        )
        n_repeats = col("epochs") + when(_before_cutoff() | _at_cutoff(), 1).otherwise(
            0
        )
        sampled = self._with_cut(keyed_docs).filter(n_repeats > 0)
        is_truncated = _at_cutoff() & (col("epoch") == col("epochs"))
        text = col("doc.text")
        text = when(is_truncated, first_words(text, col("cut_words"))).otherwise(text)
        doc = col("doc").withField("text", text).withField("epoch", col("epoch"))
        repeated = sampled.withColumn("epoch", explode(sequence(lit(0), n_repeats - 1)))
        return repeated.select(doc.alias("doc")).select("doc.*")

    def _with_cut(self, df: DataFrame) -> DataFrame:
        return skew_safe_lookup(df, self.cuts, self.cuts_bytes, "origin", "key")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` words, defaulting to the total word count of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` has a ``weight`` per ``source``.
    A source's target is its weighted share, capped at ``max_epochs`` times its size; any excess is
    redistributed to the other sources by weight. Each gets its target rounded to a whole word.

    A null source is treated as a regular source, and sources without a weight are excluded. Null or
    blank texts have size 0 and are excluded. Rows with the same id, text and source all count; if
    the cutoff falls on them, they split the remaining budget equally, rounded down. Null ids, texts
    of any length, empty input and extra columns of any name are supported. The result depends only
    on ``seed`` and the rows, not on their order or partitioning.
    """
    scratch = Scratch(docs.sparkSession)
    doc_sizes = scratch.keep(
        docs.select(
            "doc_id",
            _source_key(),
            _sampling_key(seed),
            count_words(text_or_empty()).alias("size"),
        )
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources, total_words = scratch.keep_measured(
        source_sizes.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        ),
        F.sum("source_size"),
    )
    cap = max_epochs * col("source_size")
    scale = _words_per_weight(
        sources, cap, (total_words or 0) if budget is None else budget
    )
    targets = sources.withColumn(
        "target", least(cap.cast("double"), scale * col("weight"))
    )
    cutoffs, cutoffs_bytes = scratch.keep_measured(
        _find_cutoffs(doc_sizes, targets),
        F.sum(octet_length(text_or_empty("origin.source")) + _BYTES_PER_CUTOFF),
    )
    return Mixture(docs, doc_sizes, cutoffs, cutoffs_bytes or 0, seed)


def cycling_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code-point order, nulls last."""
    sources = docs.select("source").distinct()
    order = [asc_nulls_last("source")]
    ranked = number_rows(sources, order, "rank", 0, Scratch(docs.sparkSession))
    weight = array(*map(lit, cycle))[(col("rank") % len(cycle)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return struct("source").alias("origin")


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("key")


def _before_cutoff() -> Column:
    return col("key") < col("cut_key")


def _at_cutoff() -> Column:
    return (col("key") == col("cut_key")) & (col("cut_words") > 0)


def _words_per_weight(sources: DataFrame, cap: Column, budget: int) -> float:
    """Compute the number of words to allocate per unit of weight.

    Redistributes the excess budget of capped sources until no further source reaches its cap.
    """
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= scale * col("weight")
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return scale
        scale = max(scale, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _find_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's full ``epochs``, its cutoff key, and the words to keep at that key.

    Uses a two-level prefix sum. Each key range is sorted and summed independently, then offset by
    the total of the source's preceding ranges, so a task handles a source one range at a time.
    """
    budgets = targets.withColumn("budget", F.round("target").cast("long")).selectExpr(
        "origin",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    with_range = doc_sizes.withColumn("range", shiftright("key", 64 - _RANGE_BITS))
    word_count = F.sum("size").alias("words")
    range_offsets = (
        with_range.groupBy(*_RANGE)
        .agg(word_count)
        .join(budgets, "origin")
        .select(*_RANGE, "rest", _words_before("range", "origin").alias("range_start"))
    )
    cutoffs = (
        with_range.groupBy(*_RANGE, "key")
        .agg(word_count, count("*").alias("copies"))
        .join(range_offsets, _RANGE)
        .withColumn(
            "unspent", col("rest") - col("range_start") - _words_before("key", *_RANGE)
        )
        .filter("unspent >= 0 AND unspent < words")
        .selectExpr("origin", "key AS cut_key", "unspent div copies AS cut_words")
    )
    return budgets.drop("rest").join(cutoffs, "origin", "left")


def _words_before(order_by: str, *partition_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("words").over(window) - col("words")
