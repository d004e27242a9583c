"""End-to-end tests for the queries and the corpus pipeline."""

import re
from collections import Counter
from html import unescape
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from starline.llm import queries
from tests.llm.samples import (
    documents,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support.data import tuples

EXPECTED_SCHEMAS = {
    queries.line_rule_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, "
    "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
    "kept boolean",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.document_licences: "doc_id bigint, licences array<string>, category string",
    queries.near_duplicate_classes: "doc_id bigint, class_id bigint, n_links bigint",
}


@pytest.fixture(scope="module")
def corpus(datasets):
    return datasets("sf0.01")


def check_schema_and_collect(df, schema_prefix):
    assert ", ".join(map(" ".join, df.dtypes)).startswith(schema_prefix)
    return tuples(df)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_one_row_per_document(spark, corpus, query):
    rows = check_schema_and_collect(query(spark, corpus.path), EXPECTED_SCHEMAS[query])
    assert sorted(row.doc_id for row in rows) == sorted(
        row.doc_id for row in corpus["documents"]
    )


def test_packed_sequences_are_nearly_full(spark, corpus):
    pieces = check_schema_and_collect(
        queries.packed_pieces(spark, corpus.path),
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert len(token_counts) == len(corpus["documents"])
    assert sum(piece.length for piece in pieces) == sum(token_counts.values())
    assert sum(token_counts.values()) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_quality_classifier_recall_on_held_out_documents(spark, corpus):
    rows = check_schema_and_collect(
        queries.quality_scores(spark, corpus.path),
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    for label in (0, 1):
        ids = {row.doc_id for row in corpus["labels"] if row.quality == label} & set(
            predictions
        )
        assert np.mean([predictions[doc_id] == label for doc_id in ids]) >= 0.9


def test_nearest_neighbour_recall(spark, corpus):
    rows = check_schema_and_collect(
        queries.embedding_neighbours(spark, corpus.path),
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    vectors = {row.vec_id: np.array(row.embedding) for row in corpus["embeddings"]}

    def find_nearest(query):
        return sorted(
            vectors.keys() - {query}, key=lambda n: vectors[n] @ vectors[query]
        )[-20:]

    ground_truth = {
        (query, vec_id)
        for query in vectors
        if query % 20 == 0
        for vec_id in find_nearest(query)
    }
    assert len(rows) == len(ground_truth)
    assert np.mean([(row.query_id, row.vec_id) in ground_truth for row in rows]) >= 0.9


def test_page_texts_match_article_content(spark, corpus):
    def extract_article(html):
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return text, len(text)

    rows = check_schema_and_collect(
        queries.page_texts(spark, corpus.path),
        "page_id bigint, url string, text string, n_chars bigint",
    )
    assert sorted(rows) == sorted(
        (*page[:2], *extract_article(page.html)) for page in corpus["pages"]
    )


def run_stages(spark, docs, data_dir):
    """Return each stage's output rows, adding columns with conflicting names to every input."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        arrow_table = stage(spark, with_clashing_columns(docs), data_dir).toArrow()
        results.append(tuples(arrow_table))
        docs = spark.createDataFrame(arrow_table)
        assert stage is corpus_pipeline.pack_sequences or docs.columns == [
            *corpus_pipeline.COLUMNS
        ]
    return results


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    high_quality = [(n, prose(n), "abc"[n % 3]) for n in range(100, 190)]
    # Synthetic negative training examples, a too-short text, and a near-duplicate with a menu line.
    low_quality = [(n, " | ".join(words(prose(n))), "a") for n in range(200, 230)]
    injected = [
        (300, prose(300, 45), "a"),
        (301, f"Back to top\n{prose(100)} More.", "b"),
    ]
    labels = [(n, int(n < 200)) for n, _, _ in high_quality + low_quality]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = documents(spark, high_quality + low_quality + injected)
    scored, cleaned, deduplicated, mixed, pieces = run_stages(spark, docs, tmp_path)

    assert sorted(row.doc_id for row in scored) == [*range(100, 190), 300, 301]
    assert sorted(cleaned)[90:] == [
        (301, f"{prose(100)} More.", "en", "b", len(prose(100)) + 6)
    ]
    assert sorted(deduplicated) == sorted(cleaned)[:90] == sorted(scored)[:90]
    assert Counter(row.source for row in mixed for _ in words(row.text)) == {
        "a": 1800,
        "b": 3600,
        "c": 5400,
    }
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        row.doc_id for row in mixed
    )
    assert all(piece.ids_crc32 == crc32(piece.ids) for piece in pieces)


def test_stages_with_edge_case_rows(spark, tmp_path):
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    counts = [
        stage(spark, docs, tmp_path).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [10, 5, 9] and all(counts[3:])


def test_pipeline_with_empty_input(spark, tmp_path):
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
