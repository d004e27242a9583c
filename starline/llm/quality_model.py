"""A quality classifier: a factorisation machine over hashed words, text structure and metadata.

It is fitted on a bounded sample of the labelled documents. The model has a fixed size of a few
megabytes, so scoring is a single scan without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import frexp, log2
from numbers import Number

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from starline.llm.bounded import bounded_sample
from starline.llm.factorisation import FactorisationMachine, Features
from starline.llm.hashing import hash_windows, hash_words
from starline.llm.text import utf8_bytes
from starline.operators.batches import Rows, batched_udf, map_rows
from starline.sources.scratch import Scratch

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_KINDS = [
    list(char_class.encode())
    for char_class in (
        string.ascii_uppercase,
        string.digits,
        ".",
        ",;:",
        "!?",
        "#*$%&@^~",
        "|<>",
        "\n",
    )
]
_N_STATISTICS = len(_CHARACTER_KINDS) + 7
_LEVELS = 8

# Feature vector layout: word buckets, statistics, one-hot quantised statistics, metadata buckets.
_WORD_BUCKETS = 2**16
_METADATA_BUCKETS = 2**10
_LEVEL_OFFSET = _WORD_BUCKETS + _N_STATISTICS
_METADATA_OFFSET = _LEVEL_OFFSET + _N_STATISTICS * _LEVELS
N_FEATURES = _METADATA_OFFSET + _METADATA_BUCKETS

_STATISTIC_INDICES = np.arange(_N_STATISTICS)
_FLAG_VALUE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and the metadata columns it reads in addition to ``text``."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, replacing any column of that name.

        Scores depend only on the full text and the metadata. Null text is scored as empty text, and
        null metadata as a separate category. Duplicate rows get equal scores, and empty input
        produces empty output.
        """
        model = self.machine

        def predict_probability(text: bytes, *metadata: object) -> float:
            return model.probability(extract_features(text, metadata))

        score_udf = batched_udf(docs.sparkSession, predict_probability, "double")
        return docs.withColumn("score", score_udf(utf8_bytes(), *self.metadata))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
) -> QualityModel:
    """Fit a model to predict a ``doc_id``'s ``label`` (0 or 1) from ``text`` and ``metadata``.

    Samples at most ``max_examples`` labelled documents by a hash of their ids, so results are
    reproducible. Null ids, invalid labels, labels without a document and ids with conflicting
    labels are ignored. Documents are deduplicated by id, keeping the greatest text. If there are no
    training examples, every score is 0.5.
    """

    def featurise(examples: Rows) -> Rows:
        for doc_id, label, text, *metadata_values in examples:
            yield doc_id, label, *extract_features(text, metadata_values)

    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    inputs = struct(
        utf8_bytes(), *(col(name).alias(f"m{n}") for n, name in enumerate(metadata))
    )
    with Scratch(docs.sparkSession) as scratch:
        valid_labels, total = scratch.keep_measured(
            consistent_labels.drop("highest"), count("*")
        )
        training_df = (
            docs.select("doc_id", inputs.alias("inputs"))
            .join(
                broadcast(bounded_sample(valid_labels, "doc_id", max_examples, total)),
                "doc_id",
            )
            .groupBy("doc_id", "label")
            .agg(F.max("inputs").alias("inputs"))
            .select("doc_id", "label", "inputs.*")
        )
        schema = "doc_id long, label int, indices array<int>, values array<float>"
        table = map_rows(training_df, featurise, schema).toArrow().sort_by("doc_id")

    examples = [
        Features(indices.values.to_numpy(), values.values.to_numpy())
        for indices, values in zip(table["indices"], table["values"])
    ]
    model = FactorisationMachine.fit(
        examples, table["label"].to_pylist(), N_FEATURES, rank
    )
    return QualityModel(model, tuple(metadata))


def extract_features(text: bytes, metadata: Sequence[object] = ()) -> Features:
    """Build the sparse feature vector of a UTF-8 text. Word features are L2-normalised."""
    hashes = hash_words(text.lower().split())
    word_buckets, counts = np.unique(hashes % _WORD_BUCKETS, return_counts=True)
    # The square root spreads out small ratios, which is where clean and low-quality text differ.
    statistics = np.sqrt(np.minimum(_structural_features(text, hashes, counts), 1))
    levels = np.minimum(statistics * _LEVELS, _LEVELS - 1).astype(int)
    tags = [f"{i}={_bucketise(value)!r}".encode() for i, value in enumerate(metadata)]
    metadata_buckets = np.unique(hash_words(tags) % _METADATA_BUCKETS)
    indices = [
        word_buckets,
        _WORD_BUCKETS + _STATISTIC_INDICES,
        _LEVEL_OFFSET + _STATISTIC_INDICES * _LEVELS + levels,
        _METADATA_OFFSET + metadata_buckets,
    ]
    flags = np.full(_N_STATISTICS + len(metadata_buckets), _FLAG_VALUE)
    values = [np.sqrt(counts / max(len(hashes), 1)), statistics, flags]
    return Features(
        np.concatenate(indices, dtype=np.int32, casting="unsafe"),
        np.concatenate(values, dtype=np.float32),
    )


def _bucketise(value: object) -> object:
    """Bucket numbers by their binary exponent and return other values unchanged."""
    return frexp(value)[1] if isinstance(value, Number) else value


def _structural_features(
    text: bytes, words: np.ndarray, bucket_counts: np.ndarray
) -> list[float]:
    """Compute length, repetition and character class features, each between 0 and about 1."""
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    lines = text.split(b"\n")
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    return [
        (log2(n_words) / 16) ** 2,
        len(words) / n_bytes,
        bucket_counts.max(initial=0) / n_words,
        _count_adjacent_duplicates(words) / n_words,
        _count_adjacent_duplicates(np.sort(words)) / n_words,
        _count_adjacent_duplicates(np.sort(hash_windows(words, 3))) / n_words,
        1 - len(set(lines)) / len(lines),
        *(
            sum(map(byte_counts.__getitem__, char_class)) / n_bytes
            for char_class in _CHARACTER_KINDS
        ),
    ]


def _count_adjacent_duplicates(hashes: np.ndarray) -> int:
    return np.count_nonzero(hashes[1:] == hashes[:-1])
