"""Train the network on labelled texts, and score texts by their most toxic window."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reelrank.llm.toxicity.inputs import Windows, select_features, extract_word_features
from reelrank.llm.toxicity.network import (
    ForwardPass,
    Weights,
    embed,
    init_weights,
    sigmoid,
)
from reelrank.llm.words import WordBatch, lengths_to_offsets, plain_words, chunk_texts

NUM_FEATURES = 4096
INFERENCE_BATCH_SIZE = 256
TRAINING_BATCH_SIZE = 32
TRAINING_STEPS = 200
LEARNING_RATE = 0.03
EMBEDDING_LEARNING_RATE = 1.0
WORD_DROPOUT = 0.2
PREDICTION_SCHEMA = "struct<score: double, first_word: long, n_words: long>"


@dataclass(frozen=True)
class ToxicityModel:
    """The embedding vocabulary of feature hashes, and the network weights."""

    features: pd.Index
    weights: Weights

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Return each text's highest toxicity probability across its windows, and the word span of that window."""
        words = plain_words(texts)
        windows = Windows.over(words.offsets)
        logits = self.logits(windows, *self.encode(words))
        top_windows = windows.highest(logits)
        columns = {
            # For a text without words, the network would predict its prior, which may exceed the threshold.
            "score": np.where(
                words.counts > 0, sigmoid(logits[top_windows].astype(np.float64)), 0.0
            ),
            "first_word": windows.firsts[top_windows] - words.offsets[:-1],
            "n_words": windows.lengths[top_windows],
        }
        return pa.record_batch(columns).to_struct_array()

    def encode(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return dictionary-encoded word ids and the embedding indices of each distinct word."""
        word_ids, hashes = extract_word_features(words)
        return word_ids, self.features.get_indexer(hashes.ravel()).astype(
            np.int16
        ).reshape(hashes.shape)

    def logits(
        self, windows: Windows, word_ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Compute the logit of every window, batching windows of similar length together."""
        embeddings = embed(self.weights, features)
        logits = np.empty(len(windows.firsts), np.float32)
        length_order = np.argsort(windows.lengths, kind="stable")
        for batch in np.array_split(
            length_order, math.ceil(len(logits) / INFERENCE_BATCH_SIZE)
        ):
            logits[batch] = ForwardPass(
                self.weights, embeddings, windows.grid(word_ids, batch)
            ).logits
        return logits


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    prior: float,
    steps: int = TRAINING_STEPS,
    seed: int = 42,
) -> ToxicityModel:
    """Train on texts labelled 0 or 1, where ``prior`` is the fraction of the corpus that is toxic.

    This is multiple-instance learning: a label says that some window is toxic, but not which. Training starts on
    a random window per text and switches halfway to each text's highest-scoring window. If either class is missing,
    the network predicts ``prior``.
    """
    rng = np.random.default_rng(seed)
    if labels.all() or not labels.any():
        model = ToxicityModel(pd.Index([], np.int64), init_weights(np.zeros(0), rng))
    else:
        features, log_odds = select_features(texts, labels, NUM_FEATURES)
        model = ToxicityModel(features, init_weights(log_odds, rng))
        _train(model, texts, labels, steps, rng)
    # Training batches are class-balanced, so shift the bias by the prior log odds.
    model.weights["bias"] += math.log(prior / (1 - prior))
    return model


def _train(
    model: ToxicityModel,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    windows, word_ids, features = _encode_in_chunks(model, texts)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    optimiser = _Optimiser(model.weights)
    selected_windows = windows.highest(rng.random(len(windows.firsts)))
    for step in range(steps):
        if step == steps // 2:
            selected_windows = windows.highest(
                model.logits(windows, word_ids, features)
            )
        batch = np.concatenate(
            [rng.choice(rows, TRAINING_BATCH_SIZE // 2) for rows in rows_by_label]
        )
        inputs = windows.grid(word_ids, selected_windows[batch])
        batch_vocab, inputs[inputs >= 0] = np.unique(
            inputs[inputs >= 0], return_inverse=True
        )
        # Word dropout: masking some whole-word embeddings forces the network to use character n-grams too.
        batch_features = features[batch_vocab]
        batch_features[rng.random(len(batch_features)) < WORD_DROPOUT, 0] = -1
        forward = ForwardPass(
            model.weights, embed(model.weights, batch_features), inputs, training=True
        )
        errors = (sigmoid(forward.logits) - labels[batch]).astype(np.float32)
        optimiser.step(
            forward.gradients(errors / TRAINING_BATCH_SIZE, batch_features),
            pace=min(1, 2 * (1 - step / steps)),
        )


def _encode_in_chunks(
    model: ToxicityModel, texts: pa.Array
) -> tuple[Windows, np.ndarray, np.ndarray]:
    """Apply :meth:`ToxicityModel.encode` chunk by chunk, so that only its compact results accumulate in memory."""
    counts, all_ids, all_features = [], [], []
    for words in map(plain_words, chunk_texts(texts)):
        word_ids, features = model.encode(words)
        counts.append(words.counts)
        all_ids.append((word_ids + sum(map(len, all_features))).astype(np.int32))
        all_features.append(features)
    return (
        Windows.over(lengths_to_offsets(np.concatenate(counts))),
        np.concatenate(all_ids),
        np.concatenate(all_features),
    )


class _Optimiser:
    """Adam for the layer weights, and plain SGD for the embeddings.

    Adam would update a rare word's embedding as much as an informative one's, and the network would overfit.
    """

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, pace: float) -> None:
        self.steps += 1
        clip_scale = 1 / max(1, math.hypot(*map(np.linalg.norm, gradients.values())))
        self.weights["embeddings"] -= (
            pace * EMBEDDING_LEARNING_RATE * clip_scale * gradients.pop("embeddings")
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * ((clip_scale * gradient) ** 2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-8
            self.weights[name] -= (
                pace * LEARNING_RATE * first_moment / (1 - 0.9**self.steps) / rms
            )
