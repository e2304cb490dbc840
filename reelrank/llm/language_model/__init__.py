"""Score texts with a log-bilinear language model trained on the whole corpus.

Each task trains a replica of the network on its own partition, and the replicas' weights are averaged several
times during a single epoch. The network and the counts of frequent tokens are sent to the tasks. The number of
rare tokens grows with the corpus, so their counts stay in a table and are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from reelrank.limits import BROADCAST_BYTES
from reelrank.llm.language_model.network import Network, NetworkConfig, AdaGradTrainer
from reelrank.llm.language_model.vocabulary import (
    SMOOTHING,
    SymbolTable,
    TokenBatch,
    build_symbol_table,
    count_tokens,
)
from reelrank.llm.words import make_text_udf, iter_text_chunks
from reelrank.operators.arrays import column_to_numpy
from reelrank.operators.joins import lookup_join
from reelrank.operators.sums import sum_over_partitions
from reelrank.sources.scratch import materialize

# Boundaries of the training rounds, as fractions of the corpus; weights are averaged after each round. Early rounds
# are small because replicas average poorly until their embedding dimensions are aligned.
AVERAGING_POINTS = (0, 0.1, 0.4, 1)
# Size of one token and its count in a task's lookup table.
COUNT_BYTES = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: network weights, symbol table, per-token counts, and the total and distinct token counts."""

    weights: np.ndarray
    symbols: SymbolTable
    counts: DataFrame
    tokens: int
    different: int


def train_language_model(
    docs: DataFrame, config: NetworkConfig = NetworkConfig(), seed: int = 42
) -> LanguageModel:
    """Count every token in the ``text`` column and train the network on all of them.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Null texts are treated
    as empty, duplicate rows count each time, other columns are ignored, and empty input gives an empty vocabulary.
    The weights vary slightly with the input partitioning; the counts do not.
    """
    counts_df = count_tokens(docs, config)
    total_tokens, distinct_tokens = counts_df.agg(
        F.sum("occurrences"), count("*")
    ).first()
    symbols = build_symbol_table(counts_df, config)
    weights = Network.untrained(config, seed).weights
    hash_fraction = pmod(xxhash64(lit(seed), "text"), lit(1 << 20)) / (1 << 20)
    for round_idx, (low, high) in enumerate(
        zip(AVERAGING_POINTS, AVERAGING_POINTS[1:])
    ):
        round_df = docs.select("text").where(
            (hash_fraction >= low) & (hash_fraction < high)
        )
        weights = _train_and_average(round_df, symbols, weights, [seed, round_idx])
    return LanguageModel(
        weights, symbols, counts_df, total_tokens or 0, distinct_tokens
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a unigram baseline
    with the same smoothing. A null or empty text is a single end token. Rows are scored independently, so null
    and duplicate ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    # Fewer than ``capacity`` tokens can each exceed ``1 / capacity`` of the total, so they fit the broadcast limit.
    capacity = max(1, BROADCAST_BYTES.of(docs.sparkSession) // COUNT_BYTES)
    is_frequent = col("occurrences") > model.tokens // capacity
    sums_col = _make_text_sums_udf(
        model.weights, model.symbols, model.counts.where(is_frequent).toArrow()
    )("text").alias("sums")
    sums_df = docs.select("doc_id", sums_col).select("doc_id", "sums.*")
    # Materialize immediately so that both sides of the join below see the same generated row ids.
    sums_df = materialize(sums_df.withColumn("row", monotonically_increasing_id()))

    rare_tokens_df = lookup_join(
        sums_df.select("row", explode("rare").alias("token")),
        model.counts.where(~is_frequent),
        "token",
    )
    correction = F.sum(log10(col("occurrences") / SMOOTHING + 1)).alias("gain")
    corrections_df = rare_tokens_df.groupBy("row").agg(
        count("*").alias("rare_known"), correction
    )
    sums_df = (
        sums_df.drop("rare")
        .join(corrections_df, "row", "left")
        .fillna(0, ["rare_known", "gain"])
    )
    log_counts = col("log_counts") + col("gain")
    log_total = math.log10(model.tokens + SMOOTHING * (model.different + 1))
    return sums_df.select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + col("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_per_count")).alias("score"),
    )


def _train_and_average(
    texts_df: DataFrame, symbols: SymbolTable, weights: np.ndarray, seed: list[int]
) -> np.ndarray:
    """Train one replica per partition starting from ``weights``, and return their average weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        trainer = AdaGradTrainer(Network(symbols.shape, weights), rng)
        for chunk in iter_text_chunks(batches):
            trainer.learn(*symbols.sequences(TokenBatch(chunk, symbols.shape)))
        return trainer.positions * np.append(trainer.network.weights - weights, 1)

    sums = sum_over_partitions(texts_df, train_partition, (weights.size + 1,))
    return (weights + sums[:-1].reshape(weights.shape) / max(1, sums[-1])).astype(
        np.float32
    )


def _make_text_sums_udf(
    weights: np.ndarray, symbols: SymbolTable, frequent_counts: pa.Table
):
    """Build a UDF that sums token statistics per text, treating tokens not in ``frequent_counts`` as unseen.

    A token's probability is its smoothed count times its symbol's probability per unit count, so the scores of
    the ``rare`` tokens can be corrected afterwards without running the network again.
    """
    token_index = pd.Index(column_to_numpy(frequent_counts["token"]))
    occurrences = np.append(column_to_numpy(frequent_counts["occurrences"]), 0)

    def compute_sums(texts: pa.Array) -> pa.Array:
        tokens = TokenBatch(texts, symbols.shape)
        contexts, targets = symbols.sequences(tokens)
        symbol_log_probs = Network(symbols.shape, weights).log_probabilities(
            contexts, targets, symbols.masses
        )
        counts = occurrences[token_index.get_indexer(tokens.hashes)]
        rare_positions = np.flatnonzero((counts == 0)[tokens.kinds])
        rare_offsets = np.searchsorted(rare_positions, tokens.offsets)
        text_starts = tokens.offsets[:-1]
        columns = {
            "n_tokens": np.diff(tokens.offsets),
            "n_frequent": np.diff(tokens.offsets - rare_offsets),
            "log_counts": np.add.reduceat(
                np.log10(counts + SMOOTHING)[tokens.kinds], text_starts
            ),
            "log_per_count": np.add.reduceat(
                symbol_log_probs - np.log(symbols.masses)[targets], text_starts
            )
            / math.log(10),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, tokens.hashes[tokens.kinds[rare_positions]]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    fields = "n_tokens: long, n_frequent: long, log_counts: double, log_per_count: double, rare: array<long>"
    return make_text_udf(compute_sums, f"struct<{fields}>")
