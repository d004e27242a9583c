"""Tests that token counts summed over pre-tokens match tokenising the full text."""

from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starline.llm.queries import COUNTING_TOKENIZER, tokenizer_path
from starline.llm.token_counts import PieceCounter, count_tokens, pre_tokenise
from tests.llm.samples import documents, edge_case_rows, prose, with_clashing_columns
from tests.support.data import assert_same_rows, tuples

FRAGMENTS = [
    "the",
    "Word",
    " ",
    "  ",
    " " * 19,
    "\n",
    "\r\n",
    ";\r",
    "\t",
    "▁",
    ".",
    ",",
    "...",
    ".”",
    "².",
    "<s>",
    "</s>",
    "<unk>",
    "<0x0A>",
    "12",
    "é",
    "×",
    "漢",
    "🙂",
    "\x00",
    "�",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(COUNTING_TOKENIZER)


def test_pre_token_counts_sum_to_full_text_count(model):
    tokenizer = SentencePieceProcessor(model)
    count_pieces = PieceCounter(Path(model).read_bytes())

    @settings(max_examples=1000, deadline=None, database=None)
    @given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
    def assert_counts_match(text):
        assert sum(map(count_pieces, pre_tokenise(text.encode()))) == len(
            tokenizer.encode(text)
        )

    assert_counts_match()


@pytest.mark.parametrize("broadcast_bytes", [0, 5000, 2**24])
def test_counts_match_sentencepiece_for_any_broadcast_threshold(
    spark, model, broadcast_bytes
):
    rng = Random(0)
    tokenizer = SentencePieceProcessor(model)
    texts = [prose(n) + "".join(rng.choices(FRAGMENTS, k=60)) for n in range(60)]
    rows = [*enumerate(texts, 100), *edge_case_rows()]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), model, broadcast_bytes
    )
    expected = [
        (n, len((t or "").encode()), len(tokenizer.encode(t or "")))
        for n, t, *_ in rows
    ]
    assert_same_rows(tuples(counts_df), expected)


def test_rejects_model_that_normalises_text(spark, model, monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "normalize", lambda _, text: text.strip()
    )
    with pytest.raises(ValueError, match="leaves text as it is"):
        count_tokens(documents(spark, []), model)


def test_empty_input(spark, model):
    assert count_tokens(documents(spark, []), model).isEmpty()
