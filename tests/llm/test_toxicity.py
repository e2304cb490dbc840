"""Test held-out F1 score, gradients against finite differences, and sliding window coverage."""

import random
import zlib

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from reelrank.llm.toxicity.inputs import FEATURES_PER_WORD, WINDOW_WORDS, Windows
from reelrank.llm.toxicity.network import ForwardPass, embed, init_weights
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_corpus_table,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed: int, words: int, endings=("", "er", "ish")) -> str:
    """Generate prose with a synthetic insult after every tenth word."""
    rng = random.Random(seed)
    clean_words = prose(seed, words).split()
    return " ".join(
        word if n % 10 else f"{word} grumbelz{rng.choice(endings)}"
        for n, word in enumerate(clean_words)
    )


def test_held_out_f1_on_typical_documents(spark, site):
    predictions = queries.toxicity_scores(spark, site).collect()
    labels = dict(read_corpus_table(site, "labels"))
    assert len(predictions) == len(read_corpus_table(site, "documents"))
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    confusion = to_multiset(
        [
            (labels[row.doc_id], row.predicted)
            for row in predictions
            if row.held_out and row.doc_id in labels
        ]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


def test_edge_cases_unseen_word_forms_and_trailing_insults(spark):
    texts = [
        (doc_id, (prose if doc_id % 4 else insulting)(doc_id, 30 + doc_id))
        for doc_id in range(300)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (-6, 0),
        (999, 1),
    ]
    model = train_toxicity(
        make_documents_df(spark, texts + make_edge_case_documents()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        steps=60,
    )

    toxic_rows = [
        (1, f"{prose(500, 5000)} {insulting(501, 200)}"),
        (2, insulting(502, 80, ["oid", "ness"])),
    ]
    docs_df = make_documents_df(spark, make_edge_case_documents() + toxic_rows)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(make_edge_case_documents()) + 2 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        next(row.first_word for row in scored_rows if row.doc_id == 1)
        > 5000 - WINDOW_WORDS
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_documents()]
    )


def test_large_labelled_texts_do_not_exhaust_sample_budget(spark):
    texts = [
        (doc_id, (insulting if doc_id % 2 else prose)(doc_id, 30))
        for doc_id in range(60)
    ]
    large_texts = [(doc_id, insulting(doc_id, 6000)) for doc_id in range(101, 141, 2)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in texts + large_texts], LABELS_SCHEMA
    )
    model = train_toxicity(
        make_documents_df(spark, texts + large_texts),
        labels_df,
        max_bytes=64_000,
        steps=40,
    )
    assert {
        row.doc_id
        for row in drop_toxic(
            make_documents_df(spark, texts + large_texts), model
        ).collect()
    } == set(range(0, 60, 2))


def test_empty_input_or_single_label(spark, tmp_path):
    assert queries.toxicity_scores(spark, write_corpus(tmp_path)).count() == 0
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    for labels in [], [(1, 0)]:
        assert (
            drop_toxic(
                docs_df,
                train_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
            ).count()
            == 2
        )


def test_texts_without_words_score_zero_when_all_labels_are_toxic(spark):
    docs_df = make_documents_df(
        spark, [(1, insulting(1, 30)), (2, None), (3, ""), (4, " ?! ")]
    )
    model = train_toxicity(docs_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    scores = dict(score_toxicity(docs_df, model).select("doc_id", "score").collect())
    assert scores.pop(1) > 0.3 and scores == {2: 0, 3: 0, 4: 0}


@pytest.mark.parametrize("words", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
def test_windows_overlap_and_cover_every_word(words):
    windows = Windows.over(np.array([0, words]))
    ends = windows.firsts + windows.lengths
    assert (
        windows.firsts[0] == 0
        and ends[-1] == words
        and (windows.firsts[1:] < ends[:-1]).all()
    )


def test_gradients_match_finite_differences_and_logits_ignore_padding():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in init_weights(np.zeros(9), rng).items()
    }
    weights = {name: rng.normal(0, 0.4, shape) for name, shape in shapes.items()}
    features = rng.integers(9, size=(5, FEATURES_PER_WORD))
    logit_gradients = np.array([1.0, -2.0, 0.5])
    word_indices = np.array([[0, 3, -1], [1, 4, -1], [2, -1, -1], [0, -1, -1]])

    def compute_logits(weights: dict, word_indices: np.ndarray) -> np.ndarray:
        return ForwardPass(weights, embed(weights, features), word_indices).logits

    assert compute_logits(weights, word_indices)[1] == pytest.approx(
        compute_logits(weights, word_indices[:2, 1:2])[0]
    )
    gradients = ForwardPass(
        weights, embed(weights, features), word_indices, training=True
    ).gradients(logit_gradients, features)
    for name, values in weights.items():
        step = 1e-6 * rng.standard_normal(values.shape)
        logit_delta = compute_logits(
            weights | {name: values + step}, word_indices
        ) - compute_logits(weights | {name: values - step}, word_indices)
        assert (gradients[name] * step).sum() == pytest.approx(
            logit_delta @ logit_gradients / 2, rel=1e-4
        ), name
