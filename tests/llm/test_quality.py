"""Test quality metrics against SQL and hand-computed values, and the ordering of the rule cascade."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from reelrank.llm import quality, queries, queries_sql, text_measures
from reelrank.llm.quality import RuleEstimate, QualityRule
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    query_as_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    write_corpus,
)

EIGHT_WORD_PASSAGE = "aa bb cc dd ee ff gg hh"
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 19),
    "repeated_passages": f"{EIGHT_WORD_PASSAGE} {prose(1, 37)} {EIGHT_WORD_PASSAGE}",
    "repeated_lines": prose(1, 99) + "\nmenu" * 4,
    "symbols": prose(1, 40).replace(" ", "### "),
    "shouting": prose(1, 40).upper(),
    "digits": " ".join(str(number**3) for number in range(40)),
    "word_length": " ".join(prose(seed, 9).replace(" ", "") for seed in range(30)),
    None: f"{EIGHT_WORD_PASSAGE} {prose(1, 38)} {EIGHT_WORD_PASSAGE}",
}


def test_typical_documents_match_sql(spark, site):
    assert to_multiset(queries.quality_verdicts(spark, site)) == query_as_multiset(
        queries_sql.QUALITY_VERDICTS, site
    )


def test_edge_case_documents_match_sql_and_expected_counts(spark, tmp_path):
    expected_counts = {
        "x " * 8: (8, 8, 0, 0, 0),
        "x " * 9: (9, 9, 0, 0, 9),
        f"{EIGHT_WORD_PASSAGE} i <😀> {EIGHT_WORD_PASSAGE} i": (19, 37, 2, 0, 18),
        "a\n\n \na\r\na\n \nb\na": (5, 5, 0, 2, 0),
        "yes no " * 50_000: (100_000, 250_000, 0, 0, 100_000),
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            *make_edge_case_documents(),
            *enumerate([*expected_counts, *LOW_QUALITY_TEXTS.values()]),
        ],
    )
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    assert to_multiset(actual) == query_as_multiset(
        queries_sql.QUALITY_VERDICTS, corpus_dir
    )
    assert {row[:6] for row in actual} >= {
        (doc_id, *counts) for doc_id, counts in enumerate(expected_counts.values())
    }


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_repeated_word_count_matches_brute_force(spark, monkeypatch, hashes_collide):
    def count_words_in_repeated_windows(words: list[str]) -> int:
        windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(windows)
        return len(
            {
                start + offset
                for start, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(8)
            }
        )

    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda word: lit(1).cast("long"))
    rng = random.Random(0)
    texts = [rng.choices("ab", k=length % 40) for length in range(400)]
    words_df = spark.createDataFrame(
        list(enumerate(texts)), "number int, words array<string>"
    )
    actual_df = words_df.select("number", text_measures.n_repeat_words(col("words")))
    assert dict(actual_df.collect()) == dict(
        enumerate(map(count_words_in_repeated_windows, texts))
    )


def test_cascade_tokenizes_text_once(spark):
    cascade = [RuleEstimate(rule, 1, 1) for rule in quality.RULES]
    verdicts_df = quality.apply_quality_rules(
        make_documents_df(spark, [(1, "short")]), cascade
    )
    assert (
        verdicts_df._jdf.queryExecution()
        .analyzed()
        .toString()
        .count("regexp_extract_all")
        == 1
    )


def test_each_rule_rejects_its_target_regardless_of_order(spark):
    docs_df = make_documents_df(spark, list(enumerate(LOW_QUALITY_TEXTS.values())))
    cascade = quality.plan_cascade(docs_df)
    for order in cascade, cascade[::-1]:
        assert (
            dict(
                quality.apply_quality_rules(docs_df, order)
                .select("rejected_by", "text")
                .collect()
            )
            == LOW_QUALITY_TEXTS
        )
    assert to_multiset(quality.drop_low_quality(docs_df)) == {
        (7, LOW_QUALITY_TEXTS[None], *CONFLICTING_COLUMNS): 1
    }


def test_rules_are_ordered_by_marginal_rejections_per_second():
    a, b, c, d = (QualityRule(name, isnull) for name in "abcd")
    outcomes = {frozenset("ab"): 40, frozenset("c"): 50, frozenset(): 10}
    order = quality.order_rules(
        [d, c, b, a], {"a": 1.0, "b": 2.0, "c": 10.0, "d": 5.0}, outcomes
    )
    assert order == [
        RuleEstimate(a, 1.0, 0.4),
        RuleEstimate(c, 10.0, 50 / 60),
        RuleEstimate(b, 2.0, 0),
        RuleEstimate(d, 5.0, 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    cascade = [
        RuleEstimate(rule, 1, 1)
        for rule in (
            quality.TOO_SHORT,
            QualityRule("trap", lambda metrics: 1 / metrics["n_digits"] > 0),
        )
    ]
    verdicts_df = quality.apply_quality_rules(
        make_documents_df(spark, [(1, "short"), (2, None)]), cascade
    )
    assert [row.rejected_by for row in verdicts_df.collect()] == ["too_short"] * 2


def test_empty_input(spark, tmp_path):
    assert queries.quality_verdicts(spark, write_corpus(tmp_path)).count() == 0
