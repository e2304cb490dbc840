"""Network inputs: overlapping windows of words, each word represented by its own hash and its character n-grams."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reelrank.llm.words import WordBatch, lengths_to_offsets, plain_words, chunk_texts
from reelrank.operators.arrays import offsets_to_row_indices, concat_ranges

WINDOW_WORDS = 256
WINDOW_STRIDE = 192
# Lengths, in UTF-8 bytes, of a word's prefix and suffix n-grams. They generalize to unseen forms of a stem.
NGRAM_LENGTHS = (3, 4, 5, 6, 7)
FEATURES_PER_WORD = 1 + 2 * len(NGRAM_LENGTHS)
# Class-neutral pseudo-count added to every feature, which shrinks the log odds of rare features toward zero.
PRIOR_OCCURRENCES = 100


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a batch of texts.

    Window ``w`` covers ``lengths[w]`` words starting at word ``firsts[w]``. Text ``t`` has the windows
    ``offsets[t]:offsets[t + 1]``.
    """

    offsets: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, word_offsets: np.ndarray) -> "Windows":
        """Build windows covering every word. A text's last window is end-aligned; a text without words gets an empty one."""
        n_words = np.diff(word_offsets)
        max_starts = np.maximum(n_words - WINDOW_WORDS, 0)
        counts = 1 - (-max_starts // WINDOW_STRIDE)
        text_idx = offsets_to_row_indices(lengths_to_offsets(counts))
        starts = np.minimum(
            WINDOW_STRIDE * concat_ranges(np.zeros_like(counts), counts),
            max_starts[text_idx],
        )
        return cls(
            lengths_to_offsets(counts),
            word_offsets[text_idx] + starts,
            np.minimum(n_words, WINDOW_WORDS)[text_idx],
        )

    def grid(self, word_ids: np.ndarray, window_idx: np.ndarray) -> np.ndarray:
        """Return a matrix of ``word_ids`` with one column per selected window, padded with -1."""
        positions = np.arange(max(1, self.lengths[window_idx].max()))[:, None]
        mask = positions < self.lengths[window_idx]
        padded = np.full(mask.shape, -1)
        padded[mask] = word_ids[(self.firsts[window_idx] + positions)[mask]]
        return padded

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, with ties going to the first."""
        return np.lexsort((-scores, offsets_to_row_indices(self.offsets)))[
            self.offsets[:-1]
        ]


def extract_word_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary-encoded word ids and one feature row per distinct word: its hash, then its n-gram hashes."""
    word_ids, hashes = pd.factorize(words.hashes)
    occurrence_idx = np.empty(len(hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx]
    ends = words.ends[occurrence_idx]
    features = np.zeros((len(hashes), FEATURES_PER_WORD), np.int64)
    features[:, 0] = hashes
    for i, length in enumerate(NGRAM_LENGTHS):
        eligible = np.flatnonzero(ends - starts >= length)
        for column, ngram_starts in enumerate(
            (starts[eligible], ends[eligible] - length), 1 + 2 * i
        ):
            features[eligible, column] = (
                words.hash_spans(ngram_starts, np.full(len(eligible), length)) ^ column
            )
    return word_ids, features


def select_features(
    texts: pa.Array, labels: np.ndarray, num_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the ``num_features`` most discriminative features by G-test, and their smoothed log odds ratios.

    Each word counts once per text, so that a single repetitive text cannot dominate the counts.
    """
    partial_counts, text_offset = [], 0
    for chunk in chunk_texts(texts, 4 << 20):
        words = plain_words(chunk)
        word_ids, features = extract_word_features(words)
        pairs = pd.unique(
            offsets_to_row_indices(words.offsets) + text_offset << 32 | word_ids
        )
        pair_labels, word_ids = labels[pairs >> 32], pairs & 0xFFFFFFFF
        counts = np.stack(
            [
                np.bincount(word_ids[pair_labels == label], minlength=len(features))
                for label in (0, 1)
            ],
            axis=1,
        )
        feature_counts = pd.DataFrame(
            counts.astype(np.int32)[np.nonzero(features)[0]], features[features != 0]
        )
        partial_counts.append(feature_counts.groupby(level=0, sort=False).sum())
        text_offset += len(chunk)
    feature_counts = pd.concat(partial_counts).groupby(level=0, sort=False).sum()
    counts = feature_counts.to_numpy(np.float32)
    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    g_scores = (
        counts
        * np.log(
            np.maximum(counts, 1) / (counts.sum(axis=1, keepdims=True) * class_priors)
        )
    ).sum(axis=1)
    selected = np.argsort(-g_scores, kind="stable")[:num_features]
    log_rates = np.log(counts[selected] / class_priors + PRIOR_OCCURRENCES)
    return feature_counts.index[selected], log_rates[:, 1] - log_rates[:, 0]
