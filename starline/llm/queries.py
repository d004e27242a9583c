"""Production configurations of the operators, each run on a full table at ``location``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length

from starline.llm.jaccard_join import JaccardJoin
from starline.llm.licences import scan_licences
from starline.llm.line_rules import apply_line_rules
from starline.llm.main_text import extract_main_text
from starline.llm.mixing import Mixture, cycling_weights, mix_sources
from starline.llm.neighbours import nearest_neighbours
from starline.llm.packing import pack_documents
from starline.llm.quality_model import fit_quality_model
from starline.llm.token_counts import count_tokens
from starline.session import configure

QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
END_ID = 1
NEIGHBOURS = 20
QUERY_STRIDE = 20
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{location}/{name}.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out of training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` by text and length, training on the ``quality`` labels not held out."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return fit_quality_model(docs, train_labels, metadata=["n_chars"]).score(docs)


def standard_mixture(docs: DataFrame) -> Mixture:
    """Mix sources to the word count of ``docs``, with weights cycling 1, 2, 3 and up to 3 epochs."""
    return mix_sources(docs, cycling_weights(docs))


def standard_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences; return piece positions, checksums and ``ids``."""
    pieces = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def line_rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return whether each document passes the line rules, with the underlying counts."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return apply_line_rules(docs).drop("text", "clean_text")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's word allocation in the standard mixture, including repeats."""
    return standard_mixture(read_table(spark, location, "documents")).allocation()


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return standard_pieces(
        read_table(spark, location, "documents"), tokenizer_dir
    ).drop("ids")


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Find the 20 nearest embeddings by inner product for each id divisible by 20."""
    vectors = read_table(spark, location, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's probability of being high quality and its ``predicted`` label."""
    docs, labels = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_quality_score(docs, labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 4,096-token context limit."""
    docs = read_table(spark, location, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each web page, joining its blocks with a single space."""
    extracted = extract_main_text(read_table(spark, location, "pages"))
    texts = extracted.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Return the licences declared in each document, with their positions and permissions."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return JaccardJoin(read_table(spark, location, "documents")).classes()
