"""Split texts into overlapping passages and multiply the sparse passage-term matrix by dense matrices."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from reelrank.llm.words import WordBatch, lengths_to_offsets
from reelrank.operators.arrays import offsets_to_row_indices, concat_ranges

# A passage is two blocks of this many words, so adjacent passages overlap by half.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
PASSAGE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of term ids. Passage ``p`` is rows ``first_blocks[p]`` and the next one of ``blocks``.

    The id -1 marks padding and out-of-vocabulary words, so arrays indexed by term id end in a row of zeros.
    """

    blocks: np.ndarray
    first_blocks: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def cut(cls, words: WordBatch, vocabulary: pd.Index) -> "Passages":
        """Split texts into passages that cover every word. A text with no words produces no passages."""
        passage_counts = np.minimum(
            words.counts, np.maximum(-(-words.counts // BLOCK_WORDS) - 1, 1)
        )
        block_offsets = lengths_to_offsets(passage_counts + (passage_counts > 0))
        term_ids = np.full(block_offsets[-1] * BLOCK_WORDS, -1)
        term_ids[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, words.counts)] = (
            vocabulary.get_indexer(words.hashes)
        )
        text_indices = offsets_to_row_indices(lengths_to_offsets(passage_counts))
        positions = concat_ranges(np.zeros_like(passage_counts), passage_counts)
        first_words = words.offsets[text_indices] + positions * BLOCK_WORDS
        return cls(
            term_ids.reshape(-1, BLOCK_WORDS),
            block_offsets[text_indices] + positions,
            text_indices,
            first_words,
        )

    def in_runs(self, batch_size: int = PASSAGE_BATCH_SIZE) -> Iterator[slice]:
        """Yield slices of passages small enough for their dense vectors to fit in the CPU cache."""
        return (
            slice(start, start + batch_size)
            for start in range(0, len(self.texts), batch_size)
        )

    def terms(self, passage_slice: slice) -> np.ndarray:
        """Return one row of term ids per passage."""
        first_blocks = self.first_blocks[passage_slice]
        return np.hstack([self.blocks[first_blocks], self.blocks[first_blocks + 1]])

    def times(self, term_vectors: np.ndarray, passage_slice: slice) -> np.ndarray:
        """Sum the term vectors of each passage. Each block is summed once and reused by both of its passages."""
        first_blocks = self.first_blocks[passage_slice]
        columns = self.blocks[first_blocks[0] : first_blocks[-1] + 2].T
        block_sums = term_vectors.take(columns[0], axis=0)
        for column in columns[1:]:
            block_sums += term_vectors.take(column, axis=0)
        return (block_sums[:-1] + block_sums[1:])[first_blocks - first_blocks[0]]
