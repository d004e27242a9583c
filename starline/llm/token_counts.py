"""Exact SentencePiece token counts that tokenise each distinct pre-token only once.

A *pre-token* is a span of text whose boundaries no vocabulary piece can cross, so a text's token
count is the sum over its pre-tokens. Piece counts are computed once per distinct pre-token in the
corpus, joined to each document's pre-token frequencies, and summed.

Word frequencies are heavily skewed, so the join is split. The most frequent pre-tokens use a
map-side lookup in a size-limited broadcast table. The rest go through a shuffle join, which then
has no hot keys.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from starline.llm.text import utf8_bytes
from starline.operators.batches import Rows, map_rows
from starline.sources.scratch import Scratch

_SPACE_MARK = "▁"
# Splits before a word's leading spaces, around line feeds, and between a word and . or ,
_PRE_TOKEN_PATTERN = re.compile(r" *+(?:[A-Za-zÀ-ÿ]++(?![^ \n.,])|[^ \n]++)| ++|\n")
_CROSSES_PRE_TOKEN_BOUNDARY = re.compile(r"[^ ] |\n|[A-Za-zÀ-ÿ][.,]")
# Any model that normalises characters or drops spaces changes this text.
_PROBE_TEXT = "  ﬁ\tÅ\n½  "

_MAX_BUFFERED_COUNTS = 500_000
_MIN_FREQUENCY = 4
_BYTES_PER_ENTRY = 64


class PieceCounter:
    """Counts the pieces in a pre-token. Requires a model whose piece counts are additive."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._guard_pieces = len(self._processor.encode("\n"))

    def __call__(self, pre_token: str) -> int:
        # The line feed absorbs the model's dummy prefix space and never merges into a piece.
        return len(self._processor.encode("\n" + pre_token)) - self._guard_pieces

    def check_model(self) -> None:
        processor = self._processor
        pieces = map(processor.id_to_piece, range(processor.vocab_size()))
        if (
            processor.normalize(_PROBE_TEXT)
            != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK)
            or not processor.is_byte(processor.encode("\n")[-1])
            or any(
                _CROSSES_PRE_TOKEN_BOUNDARY.search(piece.replace(_SPACE_MARK, " "))
                for piece in pieces
            )
        ):
            raise ValueError(
                "counting by pre-token needs a model with byte fallback that leaves text as it is "
                "and whose pieces stay within words"
            )


def pre_tokenise(text: bytes) -> list[str]:
    """Split UTF-8 text as the model sees it: with a prefix space, and space marks as spaces."""
    normalised = " " + text.decode(errors="replace").replace(_SPACE_MARK, " ")
    return _PRE_TOKEN_PATTERN.findall(normalised) if text else []


def count_tokens(
    docs: DataFrame, model_path: str, broadcast_bytes: int = 24 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each ``text``, excluding BOS and EOS.

    ``broadcast_bytes`` caps the table of frequent pre-tokens; it affects performance, not results.
    Null or empty text has zero tokens, and long text is never truncated. Each input row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.
    """
    model = Path(model_path).read_bytes()
    PieceCounter(model).check_model()
    scratch = Scratch(docs.sparkSession)
    vocabulary = scratch.keep(_count_vocabulary(docs, model))
    frequent_counts = docs.sparkSession.sparkContext.broadcast(
        _frequent_piece_counts(vocabulary, broadcast_bytes)
    )

    def count_frequent_tokens(rows: Rows) -> Rows:
        get_piece_count = frequent_counts.value.get
        for doc_id, text in rows:
            subtotal, rare = 0, []
            for pre_token, frequency in Counter(pre_tokenise(text)).items():
                if n_pieces := get_piece_count(pre_token):
                    subtotal += n_pieces * frequency
                else:
                    rare.append((pre_token, frequency))
            yield doc_id, len(text), subtotal, rare

    frequencies = scratch.keep(
        map_rows(
            docs.select("doc_id", utf8_bytes()),
            count_frequent_tokens,
            "doc_id long, n_bytes long, subtotal long, rare map<string,int>",
        ).withColumn("row", monotonically_increasing_id())
    )
    frequent_counts.unpersist()
    rare_totals = (
        frequencies.select("row", explode("rare").alias("pre_token", "frequency"))
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("pieces") * col("frequency")).alias("rest"))
    )
    n_tokens = col("subtotal") + coalesce("rest", lit(0))
    joined = frequencies.join(rare_totals, "row", "left")
    return joined.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def _count_vocabulary(docs: DataFrame, model: bytes) -> DataFrame:
    """Return each distinct ``pre_token`` with its frequency (``uses``) and number of ``pieces``."""

    def count_pre_tokens(rows: Rows) -> Rows:
        counts = Counter()
        for (text,) in rows:
            counts.update(pre_tokenise(text))
            if len(counts) >= _MAX_BUFFERED_COUNTS:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    def add_piece_counts(rows: Rows) -> Rows:
        count_pieces = PieceCounter(model)
        return (
            (pre_token, frequency, count_pieces(pre_token))
            for pre_token, frequency in rows
        )

    partial_counts = map_rows(
        docs.select(utf8_bytes()), count_pre_tokens, "pre_token string, uses long"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return map_rows(
        total_counts, add_piece_counts, "pre_token string, uses long, pieces long"
    )


def _frequent_piece_counts(vocabulary: DataFrame, max_bytes: int) -> dict[str, int]:
    """Return pre-token piece counts for the top frequency buckets that fit in ``max_bytes``."""
    bucket = floor(8 * log2("uses")).alias("level")
    candidates = vocabulary.filter(col("uses") >= _MIN_FREQUENCY)
    size_bytes = F.sum(octet_length("pre_token") + _BYTES_PER_ENTRY)
    bucket_sizes = sorted(
        candidates.groupBy(bucket).agg(size_bytes).collect(), reverse=True
    )
    running_totals = accumulate(n_bytes for _, n_bytes in bucket_sizes)
    top_buckets = [
        row.level
        for row, total in zip(bucket_sizes, running_totals)
        if total <= max_bytes
    ]
    if not top_buckets:
        return {}
    table = (
        candidates.filter(bucket >= top_buckets[-1])
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(zip(table["pre_token"].to_pylist(), table["pieces"].to_pylist()))
