"""Latent semantic analysis using a distributed randomised SVD of the passage TF-IDF matrix.

Follows Halko, Martinsson and Tropp (2011). The passage matrix ``A`` never leaves the executors: each task
multiplies its own rows, and only the product of ``A.T @ A`` with a tall-and-skinny matrix is aggregated.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.decontamination.passages import Passages
from reelrank.llm.words import (
    TEXT_CHUNK_BYTES,
    plain_words,
    slice_by_size,
    iter_text_chunks,
)
from reelrank.operators.arrays import (
    column_to_numpy,
    offsets_to_row_indices,
    run_offsets,
)
from reelrank.operators.sums import sum_over_partitions

OVERSAMPLING = 16
# A batch this small has few distinct terms, so its rows are fastest to multiply as a dense matrix.
DENSE_BATCH_PASSAGES = 48


def compute_idf(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents, with a trailing zero for out-of-vocabulary words."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        doc_freqs = np.zeros(len(vocabulary) + 1)
        for texts in iter_text_chunks(batches):
            words = plain_words(texts)
            term_ids = vocabulary.get_indexer(words.hashes)
            doc_term_pairs = np.sort(
                (offsets_to_row_indices(words.offsets) << 32 | term_ids)[term_ids >= 0]
            )
            doc_freqs += np.bincount(
                doc_term_pairs[run_offsets(doc_term_pairs)[:-1]] & 0xFFFFFFFF,
                minlength=len(doc_freqs),
            )
            doc_freqs[-1] += len(texts)
        return doc_freqs

    doc_freqs = sum_over_partitions(
        docs.select("text"), count_doc_freqs, (len(vocabulary) + 1,)
    )
    return np.append(1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])), 0).astype(
        np.float32
    )


def randomised_svd(
    texts: DataFrame,
    vocabulary: pd.Index,
    idf: np.ndarray,
    rank: int,
    seed: int,
    power_steps: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors (as columns) of the passage matrix of ``texts``.

    Each matrix row is a passage's TF-IDF vector, scaled so that its L2 norm equals its text's ``weight`` column.
    """
    sketch_size = min(rank + OVERSAMPLING, len(vocabulary))
    basis = np.random.default_rng(seed).standard_normal((len(idf), sketch_size))
    for _ in range(power_steps):
        basis = np.linalg.qr(_multiply_gram_matrix(texts, vocabulary, idf, basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        _project_gram_matrix(texts, vocabulary, idf, basis)
    )
    return (
        np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )


def _multiply_gram_matrix(
    texts: DataFrame, vocabulary: pd.Index, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    weighted_basis = (idf[:, None] * basis).astype(np.float32)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros(weighted_basis.shape)
        for batch in batches:
            batch_product = np.zeros_like(weighted_basis)
            for term_ids, counts in _iter_scaled_term_counts(batch, vocabulary, idf):
                batch_product[term_ids] += counts.T @ (
                    counts @ weighted_basis.take(term_ids, axis=0)
                )
            product += batch_product
        return product

    return idf[:, None] * sum_over_partitions(texts, multiply_partition, basis.shape)


def _project_gram_matrix(
    texts: DataFrame, vocabulary: pd.Index, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix of ``A @ basis``."""
    weighted_basis = (idf[:, None] * basis).astype(np.float32)
    shape = (basis.shape[1],) * 2

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros(shape)
        for batch in batches:
            batch_product = np.zeros(shape, np.float32)
            for term_ids, counts in _iter_scaled_term_counts(batch, vocabulary, idf):
                projected = counts @ weighted_basis.take(term_ids, axis=0)
                batch_product += projected.T @ projected
            product += batch_product
        return product

    return sum_over_partitions(texts, multiply_partition, shape)


def _iter_scaled_term_counts(
    batch: pa.RecordBatch, vocabulary: pd.Index, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield term ids and scaled counts for small batches of passages. The counts times ``idf`` are rows of ``A``."""
    for text_slice in slice_by_size(
        column_to_numpy(pc.binary_length(batch["text"])) + 1, TEXT_CHUNK_BYTES
    ):
        passages = Passages.cut(plain_words(batch["text"][text_slice]), vocabulary)
        weights = column_to_numpy(batch["weight"][text_slice]).astype(np.float32)[
            passages.texts
        ]
        for passage_slice in passages.in_runs(DENSE_BATCH_PASSAGES):
            term_ids, counts = _count_terms(passages.terms(passage_slice), len(idf))
            counts *= (
                weights[passage_slice]
                / np.sqrt(np.maximum(np.square(counts) @ np.square(idf[term_ids]), 1))
            )[:, None]
            yield term_ids, counts


def _count_terms(
    term_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct term ids in a batch of passages and a term frequency matrix with one row per passage."""
    term_to_column = np.zeros(vocab_size, np.int64)
    term_to_column[term_ids] = 1
    distinct_ids = np.flatnonzero(term_to_column > 0)
    term_to_column[distinct_ids] = np.arange(len(distinct_ids))
    counts = np.zeros(len(term_ids) * len(distinct_ids), np.float32)
    np.add.at(
        counts,
        (
            term_to_column[term_ids]
            + np.arange(len(term_ids))[:, None] * len(distinct_ids)
        ).ravel(),
        np.float32(1),
    )
    return distinct_ids, counts.reshape(len(term_ids), -1)
