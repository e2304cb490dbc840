"""Inverted file (IVF) cells, trained with distributed k-means over all movies.

The distance metric is weighted by the queries' second-moment matrix (Guo et al., "Quantization based Fast Inner
Product Search", 2016). The number of cells is the square root of the number of movies, so even a billion
200-dimensional vectors produce only 50 MB of centroids to send to the tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from reelrank.limits import pieces
from reelrank.operators.arrays import CHUNK_CELLS, list_column_to_matrix
from reelrank.operators.sums import sum_by_label, sum_over_partitions

KMEANS_PASSES = 4


@dataclass(frozen=True)
class Cells:
    """Cluster centroids, the ``metric`` used to assign movies to them, and each cell's fraction of the movies."""

    centres: np.ndarray
    metric: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, movies: DataFrame, queries: DataFrame, movie_count: int) -> "Cells":
        """Run k-means over all movies, initialized from a random sample. Nearby cells get nearby indices."""
        sample_df = movies.orderBy(xxhash64("id", lit("centre")), "id").limit(
            math.isqrt(movie_count)
        )
        centroids = np.unique(
            list_column_to_matrix(sample_df.toArrow()["features"]), axis=0
        ).astype(np.float64)
        dim = centroids.shape[1]

        def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                (matrix.T @ matrix for matrix in _iter_feature_matrices(batches)),
                np.zeros((dim, dim)),
            )

        cells = cls(
            centroids,
            _round_sums(
                sum_over_partitions(
                    queries.select("features"), compute_gram_matrix, (dim, dim)
                )
            ),
            None,
        )
        for _ in range(KMEANS_PASSES):
            totals = sum_over_partitions(
                movies.select("features"), cells._totals, (len(cells.centres), dim + 1)
            )
            sums, counts = np.hsplit(totals[totals[:, -1] > 0], [dim])
            cells = cls(
                _round_sums(sums / counts), cells.metric, counts.ravel() / counts.sum()
            )
        order = _order_by_proximity(cells.centres)
        return cls(cells.centres[order], cells.metric, cells.shares[order])

    def home(self, movies: np.ndarray) -> np.ndarray:
        """Return the index of each movie's nearest cell."""
        weighted_centroids = self.centres @ self.metric
        offset = (weighted_centroids * self.centres).sum(axis=1) / 2
        return np.concatenate(
            [
                (chunk @ weighted_centroids.T - offset).argmax(axis=1)
                for chunk in self._parts(movies)
            ]
        )

    def best(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """Return the top ``probes`` cells for each query, by descending centroid score."""
        rankings = (
            np.argsort(-(chunk @ self.centres.T), axis=1, kind="stable")
            for chunk in self._parts(queries)
        )
        return np.concatenate([order[:, :probes].copy() for order in rankings])

    def ahead_of_home(self, queries: np.ndarray, movies: np.ndarray) -> np.ndarray:
        """For each query-movie pair, count the cells that score higher for the query than the movie's cell."""
        counts = []
        for query_chunk, movie_chunk in zip(
            self._parts(queries), self._parts(movies), strict=True
        ):
            scores = query_chunk @ self.centres.T
            counts.append(
                (
                    scores
                    > np.take_along_axis(
                        scores, self.home(movie_chunk)[:, None], axis=1
                    )
                ).sum(axis=1)
            )
        return np.concatenate(counts)

    def _totals(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Sum a partition's movie vectors per cell, with the movie count in the last column."""
        totals = np.zeros((len(self.centres), self.centres.shape[1] + 1))
        for matrix in _iter_feature_matrices(batches):
            totals += sum_by_label(
                np.column_stack((matrix, np.ones(len(matrix)))),
                self.home(matrix),
                len(totals),
            )
        return totals

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            vectors, pieces(len(vectors) * len(self.centres), CHUNK_CELLS)
        )


def _iter_feature_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        list_column_to_matrix(batch["features"]).astype(np.float64, copy=False)
        for batch in batches
    )


def _round_sums(sums: np.ndarray) -> np.ndarray:
    """Round off the least significant digits, which depend on the order in which partial sums were added."""
    mantissas, exponents = np.frexp(sums)
    return np.ldexp(mantissas.round(7), exponents)


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Return indices that order the centroids by recursive bisection along their principal axis."""
    if len(centroids) < 3:
        return np.arange(len(centroids))
    centered = centroids - centroids.mean(axis=0)
    axis = np.linalg.svd(centered, full_matrices=False).Vh[0]
    return np.concatenate(
        [
            half[_order_by_proximity(centroids[half])]
            for half in np.array_split(np.argsort(centered @ axis), 2)
        ]
    )
