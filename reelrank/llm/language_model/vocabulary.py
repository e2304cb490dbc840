"""Corpus-wide token counts and the mapping from tokens to network symbols.

The most frequent tokens get dedicated symbols. Every other token is hashed by its prefix into a spelling group
and shares that group's probability in proportion to its smoothed count. This keeps the network size fixed while
the vocabulary is unbounded. Tokens are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from reelrank.llm.language_model.network import NetworkConfig
from reelrank.llm.words import split_on_whitespace, iter_text_chunks
from reelrank.operators.arrays import column_to_numpy, offsets_to_row_indices
from reelrank.sources.scratch import materialize

SMOOTHING = 0.1
GROUP_BYTES = 3
SYMBOLS_PER_GROUP = 8
# Larger batches pre-aggregate more tokens, so fewer rows are shuffled.
COUNT_BATCH_BYTES = 4 << 20


class TokenBatch:
    """A batch of tokenized texts: each text's words, followed by the empty word as an end-of-text token.

    Text ``t`` spans positions ``offsets[t]`` to ``offsets[t + 1]``. ``kinds`` maps each position to an index
    into ``hashes`` and ``groups``, which have one entry per distinct token.
    """

    def __init__(self, texts: pa.Array, config: NetworkConfig):
        words = split_on_whitespace(texts)
        starts = np.insert(words.starts, words.offsets[1:], 0)
        lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.kinds, self.hashes = pd.factorize(words.hash_spans(starts, lengths))
        representatives = np.empty(len(self.hashes), np.int64)
        representatives[self.kinds] = np.arange(len(self.kinds))
        prefix_hashes = words.hash_spans(
            starts[representatives], np.minimum(lengths[representatives], GROUP_BYTES)
        )
        self.groups = (prefix_hashes % _num_spelling_groups(config)).astype(np.int32)


@dataclass(frozen=True)
class SymbolTable:
    """Symbol ids for the frequent tokens (``own``) and the spelling groups, with smoothed counts (``masses``).

    Symbols are numbered by descending count. A group's count reserves probability mass for one unseen token.
    """

    shape: NetworkConfig
    own: pd.Index
    of_own: np.ndarray
    of_group: np.ndarray
    masses: np.ndarray

    def sequences(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's context (the preceding symbols in its text, nearest first) and target symbol."""
        indices = self.own.get_indexer(tokens.hashes)
        symbols = self.of_group[tokens.groups]
        symbols[indices >= 0] = self.of_own[indices[indices >= 0]]
        targets = symbols[tokens.kinds]
        positions = np.arange(len(targets)) + self.shape.context * (
            offsets_to_row_indices(tokens.offsets) + 1
        )
        padded = np.full(positions[-1] + 1, self.shape.symbols, targets.dtype)
        padded[positions] = targets
        return (
            np.stack(
                [padded[positions - lag] for lag in range(1, self.shape.context + 1)],
                axis=1,
            ),
            targets,
        )


def count_tokens(docs: DataFrame, config: NetworkConfig) -> DataFrame:
    """Return one row per distinct ``token`` with its spelling ``group`` and number of ``occurrences``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_chunks(batches, COUNT_BATCH_BYTES):
            tokens = TokenBatch(texts, config)
            yield pa.record_batch(
                {
                    "token": tokens.hashes,
                    "group": tokens.groups,
                    "times": np.bincount(tokens.kinds),
                }
            )

    partial = docs.select("text").mapInArrow(
        count_partition, "token long, group int, times long"
    )
    return materialize(
        partial.groupBy("token").agg(
            F.min("group").alias("group"), F.sum("times").alias("occurrences")
        )
    )


def build_symbol_table(counts: DataFrame, config: NetworkConfig) -> SymbolTable:
    """Assign dedicated symbols to the most frequent tokens and aggregate the remaining counts by spelling group."""
    top_k = config.symbols - _num_spelling_groups(config)
    top = counts.orderBy(desc("occurrences"), "token").limit(top_k).toArrow()
    occurrences, distinct_counts = np.zeros((2, config.symbols), np.int64)
    for group, *totals in (
        counts.groupBy("group").agg(F.sum("occurrences"), count("*")).collect()
    ):
        occurrences[top_k + group], distinct_counts[top_k + group] = totals
    occurrences[: len(top)] = column_to_numpy(top["occurrences"])
    np.subtract.at(
        occurrences,
        top_k + column_to_numpy(top["group"]),
        column_to_numpy(top["occurrences"]),
    )
    np.subtract.at(distinct_counts, top_k + column_to_numpy(top["group"]), 1)
    smoothed = occurrences + SMOOTHING * (distinct_counts + 1)
    # A small corpus leaves some symbols unused, and these must not take any probability mass.
    smoothed[len(top) : top_k] = np.finfo(np.float32).tiny
    order = np.argsort(-smoothed, kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    return SymbolTable(
        config,
        pd.Index(column_to_numpy(top["token"])),
        ranks[:top_k],
        ranks[top_k:],
        smoothed[order],
    )


def _num_spelling_groups(config: NetworkConfig) -> int:
    return max(1, config.symbols // SYMBOLS_PER_GROUP)
