"""Candidate pruning with vectors quantized to small integers (Li et al., "FEXIPRO", 2017).

Appending the threshold to a query as an extra dimension reduces the comparison to the sign of a dot product, so all
vectors can be scaled to the same norm before quantization. Two more dimensions add an error margin that prevents
false negatives. The products are small enough to pack four into a double and compute them in one multiplication.
"""

import numpy as np

from reelrank.limits import pieces

# Products packed into a double's 52-bit mantissa, and bits per product. A lane's top bit is set if it is non-negative.
LANES = 4
LANE_BITS = 13
LANE_MULTIPLIERS = 1 << LANE_BITS * np.arange(LANES, dtype=np.int64)
LANE_SIGN_BITS = LANE_MULTIPLIERS << LANE_BITS - 1
SIGN_MASK = LANE_SIGN_BITS.sum()
# Above this many dimensions, the quantization error is too large for effective pruning.
MAX_ENTRIES = 64
# Norms above this, or below its inverse, cannot be squared and divided safely.
MAX_NORM = 1e50
# Doubles computed per block, sized to fit the per-core cache, and how many of them belong to one query.
CACHED_CELLS = 1 << 17
ROW_CELLS = 256
# If a larger fraction of the scores passes the filter, rescoring them costs more than quantization saves.
PASSING_SHARE = 1 / 128


class QuantizedMovies:
    """Quantized movie ``vectors``, in a basis that balances their per-axis variance with that of ``query_sample``."""

    def __init__(self, vectors: np.ndarray, query_sample: np.ndarray):
        num_chunks = pieces(vectors.size, CACHED_CELLS)
        self._mean = vectors.mean(axis=0)
        eigenvalues, basis = np.linalg.eigh(query_sample.T @ query_sample)
        variances = np.square((vectors[::num_chunks] - self._mean) @ basis).mean(axis=0)
        scales = (
            _relative_variances(eigenvalues) / _relative_variances(variances)
        ) ** 0.25
        # For near-identical movies, the extra dimension must still dominate the rounding error of their mean score.
        self._unit = max(
            np.sqrt(variances @ scales**2),
            1e-6 * np.linalg.norm(self._mean),
            1 / MAX_NORM,
        )
        self._query_basis = basis / scales
        projected = (
            (chunk - self._mean) @ (basis * scales)
            for chunk in np.array_split(vectors, num_chunks)
        )
        self._rounded = np.vstack([_rounded(chunk, self._unit) for chunk in projected])

    @staticmethod
    def suit(dim: int, norms: np.ndarray) -> bool:
        """Return whether quantized screening supports vectors with ``dim`` dimensions and these ``norms``."""
        return dim <= MAX_ENTRIES and np.all(
            (norms == 0) | (norms > 1 / MAX_NORM) & (norms < MAX_NORM)
        )

    def screen(
        self, features: np.ndarray, floor: np.ndarray, movie_rows: np.ndarray
    ) -> np.ndarray | None:
        """Return flat indices of the scores for ``movie_rows`` that may exceed ``floor``, or None if too many do."""
        bias = (features @ self._mean - floor) / self._unit
        if not np.isfinite(bias).all():
            return None
        quantized_queries = _rounded(features @ self._query_basis, bias).astype(
            np.float64
        )
        # Swap the last two columns so that each side's error margin is multiplied by the other side's constant 1.
        quantized_queries[:, [-2, -1]] = quantized_queries[:, [-1, -2]]
        packed_movies = np.einsum(
            "l,wlk->wk",
            LANE_MULTIPLIERS,
            self._rounded[
                np.resize(movie_rows, (pieces(len(movie_rows), LANES), LANES))
            ],
        )
        # From 2**52 to 2**53, a double's low bits equal those of the integer. No partial sum exceeds that range.
        packed_movies[:, -2] += 2**52 + SIGN_MASK
        candidates, step = [], CACHED_CELLS // ROW_CELLS
        for movie_start in range(0, len(packed_movies), ROW_CELLS):
            movie_block = np.ascontiguousarray(
                packed_movies[movie_start : movie_start + ROW_CELLS].T, np.float64
            )
            for query_start in range(0, len(quantized_queries), step):
                rows, columns = _find_non_negative(
                    (
                        quantized_queries[query_start : query_start + step]
                        @ movie_block
                    ).view(np.int64)
                )
                columns += movie_start * LANES
                candidates.append(
                    ((query_start + rows) * len(movie_rows) + columns)[
                        columns < len(movie_rows)
                    ]
                )
            if (
                sum(map(len, candidates))
                > len(quantized_queries)
                * (movie_start + ROW_CELLS)
                * LANES
                * PASSING_SHARE
            ):
                return None
        return np.sort(np.concatenate(candidates))


def _rounded(vectors: np.ndarray, bias: np.ndarray | float) -> np.ndarray:
    """Quantize each vector and its ``bias`` to integers, then append its error margin and a constant 1.

    Vectors are scaled so that the dot product of any two, including both error margins, fits in a lane.
    """
    augmented = np.column_stack((vectors, np.broadcast_to(bias, len(vectors))))
    max_error = np.sqrt(augmented.shape[1]) / 2
    target_norm = 2 ** ((LANE_BITS - 1) / 2) - 2 * max_error - 1
    augmented *= target_norm / _row_norms(augmented)[:, None]
    quantized = np.rint(augmented)
    error_margin = (
        np.ceil(_row_norms(augmented - quantized) * (target_norm + max_error / 2)) + 1
    )
    return np.column_stack(
        (quantized, error_margin, np.ones_like(error_margin))
    ).astype(np.int16)


def _find_non_negative(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the non-negative products, counting each lane as a column."""
    candidate_rows = np.flatnonzero(np.bitwise_or.reduce(packed, axis=1) & SIGN_MASK)
    rows, words = np.divmod(
        np.flatnonzero(packed[candidate_rows] & SIGN_MASK != 0), packed.shape[1]
    )
    matches, lanes = np.nonzero(
        packed[candidate_rows[rows], words, None] & LANE_SIGN_BITS
    )
    return candidate_rows[rows[matches]], words[matches] * LANES + lanes


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _relative_variances(variances: np.ndarray) -> np.ndarray:
    return (variances / (variances.max() or 1.0)).clip(1e-4)
