"""Tests for line rules against a pure-Python reference and hand-written cases."""

from collections import Counter
from random import Random

import pytest

from starline.llm.line_rules import LineRules, apply_line_rules
from tests.llm.samples import (
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.data import assert_same_rows, final_plan, tuples

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def verdicts(spark, texts, rules=LineRules()):
    return sorted(tuples(apply_line_rules(documents(spark, texts), rules)))


def test_base_metrics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a", "b", "é|", "<🙂>", " ", " ", "\n", "\r\n", "\t", " ", "1"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    rows = [*enumerate(texts, 100), *edge_case_rows()]
    result_df = apply_line_rules(with_clashing_columns(documents(spark, rows)))
    expected = [(row[0], *expected_base_metrics(row[1]), "extra") for row in rows]
    assert_same_rows(
        tuples(result_df.select("doc_id", *BASE_COLUMNS, "`a.b`")), expected
    )


@pytest.mark.parametrize(
    "rule, lines",
    [
        (
            "navigation",
            ["Home | News | Sport.", "Shop > Shoes > Boots", "Back to top.", "» MENU"],
        ),
        (
            "punctuation",
            ["no sentence ends here", "v1.2 of x", "BUY!! NOW!! OK!!", "a*** b### c."],
        ),
        (
            "boilerplate",
            ["All Rights Reserved.", "We use cookies.", prose(0).split("\n")[0]],
        ),
    ],
)
def test_each_rule_removes_only_matching_lines(spark, rule, lines):
    for row in verdicts(spark, [f"{prose(0)}\n{line}\n{prose(1)}" for line in lines]):
        assert row.clean_text == f"{prose(0)}\n{prose(1)}"
        assert getattr(row, f"n_{rule}_lines") == 1
        assert row.kept


def test_preserves_prose_and_paragraph_breaks(spark):
    lines = ['She said "go."', "", "Is a > b? Yes!! Or so", " ", "", "你好。"]
    lines += ["Go home.", prose(2, 35)]
    text = (
        "\n".join([prose(0), *lines]) + " It has a privacy policy, too." + " More." * 3
    )
    (row,) = verdicts(spark, [text])
    assert (row.clean_text, row.lost_share, row.kept) == (text, 0, True)


def test_rejects_document_exceeding_max_lost_share(spark):
    text = prose(0)
    at_limit, over_limit = (f"{text}\n{'x' * (len(text) + extra)}" for extra in (-1, 0))
    assert [
        (r.base_failed, r.kept) for r in verdicts(spark, [at_limit, over_limit])
    ] == [
        (False, True),
        (False, False),
    ]
    assert verdicts(
        spark, [over_limit], LineRules(max_lost_share=0.6, menu_entries=())
    )[0].kept


def test_rejects_short_null_and_repetitive_texts(spark):
    rows = verdicts(spark, [prose(0, 50), prose(0, 49), None, "", "Buy it now. " * 40])
    assert [row.kept for row in rows] == [True, False, False, False, False]
    assert (rows[2].clean_text, rows[2].lost_share) == ("", 0)


def test_empty_input(spark):
    assert verdicts(spark, []) == []


def test_runs_in_single_pass_without_python_udf_or_shuffle(spark):
    docs = spark.range(9).selectExpr("repeat(concat(id, ' a. '), 30) AS text")
    plan = final_plan(apply_line_rules(docs).filter("kept OR n_words > 1"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(text") <= 2
