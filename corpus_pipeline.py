"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last return only the ``documents`` columns. See each stage's operator for how it
handles nulls, duplicate rows, very long texts and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from starline.llm.jaccard_join import JaccardJoin
from starline.llm.line_rules import apply_line_rules
from starline.llm.queries import (
    QUALITY_THRESHOLD,
    read_table,
    standard_mixture,
    standard_pieces,
    with_quality_score,
)
from starline.sources.scratch import Scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``; keep all if there are no labels."""
    scored_df = with_quality_score(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select(*COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop null, short, repetitive or heavily trimmed documents."""
    filtered_df = apply_line_rules(docs.select(*COLUMNS)).filter("kept")
    return _with_char_count(filtered_df.withColumn("text", col("clean_text")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return JaccardJoin(docs.select(*COLUMNS)).one_per_class()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. Upsampled documents repeat with the same id."""
    return _with_char_count(standard_mixture(docs.select(*COLUMNS)).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return its chunks with ids and positions."""
    return standard_pieces(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)
