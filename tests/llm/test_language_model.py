"""Test unigram counts against a Python reference, probability normalisation, and the score gain on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.language_model import score_texts, train_language_model
from reelrank.llm.language_model.network import TILE_SIZE, Network, NetworkConfig
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_corpus_table,
    write_corpus,
)
from tests.sites import TIGHT_LIMITS, settings

TINY_SHAPE = NetworkConfig(classes=4, class_size=8, dimensions=5, context=2)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def expected_unigram_scores(
    train_rows: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in tokens(text)])
        for doc_id, text in eval_rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 0.1) / smoothed_total) for freq in freqs),
        )
        for doc_id, freqs in counts_by_doc
    ]


def assert_scores_close(actual: list[tuple], expected: list[tuple]) -> None:
    sorted_rows = (
        sorted(map(tuple, rows), key=lambda row: (str(row[0]), *row[1:]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


def make_random_network() -> Network:
    return Network(
        TINY_SHAPE,
        np.random.default_rng(0).normal(
            0, 0.5, Network.untrained(TINY_SHAPE, 0).weights.shape
        ),
    )


def test_unigram_scores_and_held_out_gain_on_typical_documents(spark, site):
    rows = read_corpus_table(site, "documents")
    actual = queries.language_model_scores(spark, site).collect()
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    assert_scores_close(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in actual],
        expected_unigram_scores(train_rows, rows),
    )
    assert {row.doc_id for row in actual if not row.held_out} == set(dict(train_rows))
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens(text)) for _, text in train_rows)
    }
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    train_rows = [
        *make_edge_case_documents(),
        *((doc_id, prose(doc_id, 50)) for doc_id in range(30)),
    ]
    eval_rows = [
        *make_edge_case_documents(),
        (1, "never seen " * 100),
        (2, prose(2, 50)),
    ]
    model = train_language_model(make_documents_df(spark, train_rows))
    broadcast_scores = score_texts(make_documents_df(spark, eval_rows), model).collect()
    assert_scores_close(
        [row[:4] for row in broadcast_scores],
        expected_unigram_scores(train_rows, eval_rows),
    )
    assert all(-math.inf < row.score < 0 for row in broadcast_scores)
    with settings(spark, TIGHT_LIMITS):
        assert_scores_close(
            score_texts(make_documents_df(spark, eval_rows), model).collect(),
            broadcast_scores,
        )


def test_learns_word_order_and_total_probability_is_at_most_one(spark):
    rng = random.Random(0)
    names = [f"name{i}" for i in range(40)]
    model = train_language_model(
        make_documents_df(
            spark, [(n, f"hi {rng.choice(names)}") for n in range(30_000)]
        ),
        TINY_SHAPE,
    )
    texts = [f"{a} {b}".strip() for a in ["hi", *names] for b in ["", "hi", *names]]
    scored_rows = score_texts(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    scores = {texts[row.doc_id]: row.score for row in scored_rows}
    assert scores["hi name1"] > scores["name1 hi"] + 2
    assert 0.7 < sum(10**score for score in scores.values()) <= 1


def test_empty_training_set(spark, tmp_path):
    assert queries.language_model_scores(spark, write_corpus(tmp_path)).count() == 0
    (row,) = score_texts(
        make_documents_df(spark, [(1, "a b")]),
        train_language_model(make_documents_df(spark, [])),
    ).collect()
    assert (
        (row.n_tokens, row.n_known) == (3, 0)
        and row.base_score == pytest.approx(0)
        and math.isfinite(row.score)
    )


def test_next_symbol_probabilities_sum_to_one():
    contexts = np.tile([3, TINY_SHAPE.symbols], (TINY_SHAPE.symbols, 1))
    masses = np.arange(TINY_SHAPE.symbols, 0, -1.0)
    probabilities = np.exp(
        make_random_network().log_probabilities(
            contexts, np.arange(TINY_SHAPE.symbols), masses
        )
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    contexts = rng.integers(TINY_SHAPE.symbols, size=(TILE_SIZE, 2))
    targets = rng.integers(TINY_SHAPE.symbols, size=TILE_SIZE)
    classes = targets // TINY_SHAPE.class_size

    def compute_loss(weights: np.ndarray) -> float:
        network, total = Network(TINY_SHAPE, weights), 0.0
        for i, context in enumerate(contexts):
            predicted = np.append(
                (network.embeddings[context].ravel() @ network.context_matrices)[:-1], 1
            )
            is_other = np.arange(TILE_SIZE) != i
            class_vectors = network.class_vectors[classes]
            symbol_vectors = network.symbol_vectors[targets]
            for vectors, noise_mask in (class_vectors, is_other), (
                symbol_vectors,
                is_other & (classes == classes[i]),
            ):
                positive_probs = 1 / (
                    1 + noise_mask.sum() * np.exp(-vectors @ predicted)
                )
                total -= (
                    np.log(positive_probs[i])
                    + np.log(1 - positive_probs[noise_mask]).sum()
                )
        return total

    network = make_random_network()
    step = 1e-6 * rng.standard_normal(network.weights.shape)
    loss_delta = (
        compute_loss(network.weights + step) - compute_loss(network.weights - step)
    ) / 2
    assert (network.gradient(contexts, targets) * step).sum() == pytest.approx(
        loss_delta, rel=1e-4
    )
