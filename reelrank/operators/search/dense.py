"""Exact inner product search over latent vectors, pruning movies that cannot reach the top k.

The angle between two vectors is at least the difference of their angles to a common axis. Together with their
norms, this gives an upper bound on their dot product (Abuzaid et al., "To Index or Not to Index", 2019).
Queries with similar angles scan the movies in batches, by descending upper bound, and each query stops as soon
as the bound falls below its k-th best score. Once the top-k lists are full, few scores can still qualify, so
candidates are screened in float32, with a margin for rounding error, and rescored in float64.
When candidates become rare, screening switches to faster integer quantization (:mod:`.coarse`).
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from reelrank.operators.arrays import (
    CHUNK_CELLS,
    chunks,
    number_duplicates,
    list_column_to_matrix,
    column_to_numpy,
    find_in_sorted,
    concat_ranges,
)
from reelrank.operators.search.coarse import QuantizedMovies
from reelrank.operators.search.shortlists import (
    Cutoff,
    Hits,
    group_maxima,
    find_seen_indices,
    select_candidates,
    filter_by_min_score,
)

# Number of queries that share one scan order of the movies.
GROUP_QUERIES = 2048
# Number of movies in the first batch; later batches double in size.
FIRST_SLAB_SIZE = 256
# Added to the cosine in each upper bound; far larger than any rounding error.
BOUND_TOLERANCE = 1e-6
# Number of float32 scores computed per block, sized to fit the per-core cache.
SCREEN_CELLS = 1 << 17
# If a larger fraction of a batch's scores are candidates, scoring the whole batch is faster than selecting them.
SCREENING_FRACTION = 1 / 16
# Once a batch has a smaller candidate fraction, use quantized screening on up to ``COARSE_SLAB_SIZE`` movies at a time.
COARSE_FRACTION = 1 / 1024
COARSE_SLAB_SIZE = 16384


def scan_vectors(queries: pa.Table, movies: pa.Table, cut: Cutoff) -> Iterator[Hits]:
    """Score movies against queries by the dot product of their ``features``."""
    ids = column_to_numpy(movies["id"])
    vectors = _feature_matrix(movies)
    return (_scan_exhaustive if cut.k is None else _scan_with_pruning)(
        queries, ids, vectors, cut
    )


def _scan_exhaustive(
    queries: pa.Table, ids: np.ndarray, vectors: np.ndarray, cut: Cutoff
) -> Iterator[Hits]:
    for chunk in chunks(queries, len(ids)):
        scores = _feature_matrix(chunk) @ vectors.T
        scores[find_seen_indices(chunk, ids)] = -np.inf
        # Unlimited lists are long, so sorting them per query is much faster than sorting the whole chunk at once.
        for query_id, query_scores in zip(
            column_to_numpy(chunk["id"]), scores, strict=True
        ):
            columns = np.flatnonzero(query_scores > cut.above)
            yield {
                "id": np.full(len(columns), query_id),
                "movie_id": ids[columns],
                "rating": query_scores[columns],
            }


def _scan_with_pruning(
    queries: pa.Table, ids: np.ndarray, vectors: np.ndarray, cut: Cutoff
) -> Iterator[Hits]:
    query_sample = _feature_matrix(queries.slice(0, GROUP_QUERIES))
    axis = np.linalg.eigh(query_sample.T @ query_sample)[1][:, -1]
    movie_norms, movie_angles = _to_polar(vectors, axis)
    query_norms, query_angles = _to_polar(_feature_matrix(queries), axis)
    duplicate_ranks = number_duplicates(vectors)
    get_quantized = None
    if QuantizedMovies.suit(vectors.shape[1], np.append(movie_norms, query_norms)):
        get_quantized = cache(lambda: QuantizedMovies(vectors, query_sample))

    nonzero_rows = np.flatnonzero(query_norms)
    nonzero_rows = nonzero_rows[np.argsort(query_angles[nonzero_rows])]
    for start in range(0, len(nonzero_rows), GROUP_QUERIES):
        group = nonzero_rows[start : start + GROUP_QUERIES]
        angle_diffs = movie_angles - movie_angles.clip(
            query_angles[group[0]], query_angles[group[-1]]
        )
        upper_bounds = movie_norms * (np.cos(angle_diffs) + BOUND_TOLERANCE)
        yield from _scan_group(
            queries.take(group),
            ids,
            vectors,
            upper_bounds,
            duplicate_ranks,
            cut,
            get_quantized,
        )
    # A zero-norm query scores all movies equally, so treat them as duplicates of the first.
    for chunk in chunks(queries.filter(query_norms == 0), FIRST_SLAB_SIZE):
        yield from _scan_group(
            chunk, ids, vectors, np.zeros(len(ids)), np.arange(len(ids)), cut
        )


def _scan_group(
    queries: pa.Table,
    ids: np.ndarray,
    vectors: np.ndarray,
    upper_bounds: np.ndarray,
    copies: np.ndarray,
    cut: Cutoff,
    get_quantized: Callable[[], QuantizedMovies] | None = None,
) -> Iterator[Hits]:
    """Scan the movies for one query group by descending upper bound, stopping early where possible.

    ``upper_bounds`` holds each movie's maximum score for a unit-norm query; ``copies`` counts its earlier duplicates.
    """
    features, (seen_rows, seen_movies) = _feature_matrix(queries), find_seen_indices(
        queries, ids
    )
    query_norms = np.linalg.norm(features, axis=1)
    order = np.flatnonzero(copies < cut.depth + np.bincount(seen_rows).max(initial=0))
    order = order[np.argsort(-upper_bounds[order])]

    seen_pairs = np.sort(seen_rows * len(ids) + seen_movies)
    top_scores = np.full((len(queries), cut.depth), -np.inf)
    if "bound" in queries.column_names:
        top_scores[:] = column_to_numpy(queries["bound"])[:, None]

    def update_top_scores(rows: np.ndarray, scores: np.ndarray) -> None:
        top_scores[rows] = np.partition(
            np.hstack((top_scores[rows], scores)), -cut.depth, axis=1
        )[:, -cut.depth :]

    def score_batch(active: np.ndarray, batch: np.ndarray) -> tuple:
        scores = features[active] @ vectors[batch].T
        in_batch = np.isin(seen_movies, batch, kind="table") & np.isin(
            seen_rows, active, kind="table"
        )
        scores[
            np.searchsorted(active, seen_rows[in_batch]),
            np.searchsorted(batch, seen_movies[in_batch]),
        ] = -np.inf
        has_candidates = scores.max(axis=1) > floor[active]
        active = active[has_candidates]
        scores = scores[has_candidates]
        update_top_scores(active, group_maxima(scores, cut.depth))
        rows, columns = select_candidates(scores, cut, bound=top_scores[active, 0])
        return active[rows], ids[batch[columns]], scores[rows, columns]

    def score_pairs(rows: np.ndarray, movies: np.ndarray) -> tuple:
        scores = np.einsum("ij,ij->i", features[rows], vectors[movies])
        scores[find_in_sorted(seen_pairs, rows * len(ids) + movies)[0]] = -np.inf
        unique_rows, inverse, counts = np.unique(
            rows, return_inverse=True, return_counts=True
        )
        padded = np.full((len(unique_rows), counts.max()), -np.inf)
        padded[inverse, concat_ranges(np.zeros_like(counts), counts)] = scores
        update_top_scores(unique_rows, padded)
        return rows, ids[movies], scores

    floor, hits, offset, step = (
        cut.floor(top_scores[:, 0]),
        [],
        0,
        max(1, SCREEN_CELLS // vectors.shape[1]),
    )
    use_quantized = False
    while offset < len(order) and len(
        active := np.flatnonzero(query_norms * upper_bounds[order[offset]] > floor)
    ):
        candidates = None
        if get_quantized and use_quantized:
            batch = order[offset : offset + min(4 * offset, COARSE_SLAB_SIZE)]
            if (
                candidates := get_quantized().screen(
                    features[active], floor[active], batch
                )
            ) is None:
                get_quantized = None
        if candidates is None:
            batch = np.sort(
                order[
                    offset : offset
                    + max(FIRST_SLAB_SIZE, min(offset, 2 * CHUNK_CELLS // len(active)))
                ]
            )
            max_candidates = len(active) * min(
                len(batch) * SCREENING_FRACTION, 2 * cut.depth
            )
            candidates = _screen(
                features[active],
                query_norms[active],
                floor[active],
                vectors[batch],
                max_candidates,
            )
            # Quantizing the movies only pays off if enough active queries remain to amortize the cost.
            use_quantized = (
                candidates is not None
                and len(candidates) < len(active) * len(batch) * COARSE_FRACTION
            )
            use_quantized &= 2 * len(active) > GROUP_QUERIES
        offset += len(batch)
        if candidates is None:
            hits.append(score_batch(active, batch))
        else:
            for start in range(0, len(candidates), step):
                rows, columns = np.divmod(candidates[start : start + step], len(batch))
                hits.append(score_pairs(active[rows], batch[columns]))
        floor = cut.floor(top_scores[:, 0])
    yield from filter_by_min_score(hits, column_to_numpy(queries["id"]), floor)


def _screen(
    features: np.ndarray,
    lengths: np.ndarray,
    floor: np.ndarray,
    vectors: np.ndarray,
    most: float,
) -> np.ndarray | None:
    """Return flat indices of the scores that may exceed their query's ``floor``, or None if more than ``most`` do.

    Both sides are scaled to a norm of at most 1, so the float32 error is below the number of terms times epsilon.
    """
    max_norm = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())
    scales = lengths * max_norm
    if not np.all(np.isfinite(scales) & (scales > 0)):
        return None
    error_margin = (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    thresholds = ((floor / scales).clip(-2, 2) - error_margin).astype(np.float32)[
        :, None
    ]
    scaled_queries = (features / lengths[:, None]).astype(np.float32)
    scaled_movies = np.ascontiguousarray((vectors / max_norm).T, np.float32)
    candidates = []
    count = 0
    step = max(SCREEN_CELLS // len(vectors), vectors.shape[1])
    for start in range(0, len(scaled_queries), step):
        scores = scaled_queries[start : start + step] @ scaled_movies
        block_thresholds = thresholds[start : start + step]
        # Most rows have no candidates, and checking the row maximum is faster than comparing every score.
        candidate_rows = np.flatnonzero(
            scores.max(axis=1, keepdims=True) > block_thresholds
        )
        rows, columns = np.divmod(
            np.flatnonzero(scores[candidate_rows] > block_thresholds[candidate_rows]),
            len(vectors),
        )
        candidates.append((start + candidate_rows[rows]) * len(vectors) + columns)
        if (count := count + len(candidates[-1])) > most:
            return None
    return np.concatenate(candidates)


def _to_polar(vectors: np.ndarray, axis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angle to the unit vector ``axis``."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    projections = vectors @ axis
    return np.sqrt(squared_norms), np.arctan2(
        np.sqrt(np.maximum(squared_norms - projections**2, 0)), projections
    )


def _feature_matrix(rows: pa.Table) -> np.ndarray:
    return list_column_to_matrix(rows["features"]).astype(np.float64, copy=False)
