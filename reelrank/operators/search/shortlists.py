"""Cutoff criteria and top-k selection, turning blocks of scores into ranked lists within a task.

A *scan* takes a tile's queries and its movies, the latter sorted by id, and yields *hits*: equal-length
arrays ``id``, ``movie_id`` and ``rating`` holding a superset of the pairs in the final lists. All hits for
a query are yielded together. Scores are computed block by block and never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.functions.scores import SCORE_SCALE
from reelrank.operators.arrays import (
    groups,
    column_to_numpy,
    offsets_to_row_indices,
    find_in_sorted,
    ragged,
    concat_ranges,
    run_offsets,
)

# Number of hits to buffer before sorting and emitting a batch.
BATCH_HITS = 20_000
# Number of column groups per rank; their maxima are used to estimate the k-th best score.
GROUP_MAXIMA_PER_RANK = 8
# The smallest power of two that gives a finer resolution than the precision at which scores are compared.
BINARY_SCALE = 2.0 ** int(SCORE_SCALE).bit_length()


@dataclass(frozen=True)
class Cutoff:
    """Selection criteria for a list: the top ``k`` movies (all if None) with a score greater than ``above``."""

    k: int | None = None
    above: float = -np.inf
    skip_self: bool = False

    def __post_init__(self):
        if self.k is not None and self.k < 1:
            raise ValueError(f"a list needs at least one place, not {self.k}")

    @property
    def depth(self) -> int | None:
        """The number of results a scan must retrieve: ``k``, plus one if a self-match may be dropped."""
        return None if self.k is None else self.k + self.skip_self

    def floor(self, bound: np.ndarray) -> np.ndarray:
        """Return the threshold a candidate must exceed once ``depth`` scores have reached ``bound``, allowing ties."""
        return np.maximum(np.nextafter(bound - 2 / SCORE_SCALE, -np.inf), self.above)


Hits = dict[str, np.ndarray]
Scan = Callable[[pa.Table, pa.Table, Cutoff], Iterator[Hits]]


def keys(scores: np.ndarray | float) -> np.ndarray:
    """Quantize scores to the precision at which they are compared."""
    return np.rint(scores * SCORE_SCALE)


def with_compact_scores(scan: Scan) -> Scan:
    """Wrap ``scan`` to zero the low-order score bits, which are incompressible and do not affect the sort key."""

    def compact_scan(
        queries: pa.Table, movies: pa.Table, cut: Cutoff
    ) -> Iterator[Hits]:
        for hits in scan(queries, movies, cut):
            yield {
                **hits,
                "rating": np.rint(keys(hits["rating"]) * (BINARY_SCALE / SCORE_SCALE))
                / BINARY_SCALE,
            }

    return compact_scan


def group_maxima(scores: np.ndarray, depth: int) -> np.ndarray:
    """Reduce each row to the maxima of its column groups, approximately preserving its top ``depth`` scores."""
    num_rows, num_cols = scores.shape
    group_size = max(1, num_cols // (GROUP_MAXIMA_PER_RANK * depth))
    return (
        scores[:, : num_cols - num_cols % group_size]
        .reshape(num_rows, group_size, num_cols // group_size)
        .max(axis=1)
    )


def kth_score_lower_bound(scores: np.ndarray, depth: int | None) -> np.ndarray:
    """Return a lower bound on each row's ``depth``-th highest score."""
    if depth is None or scores.shape[1] < depth:
        return np.full(len(scores), -np.inf)
    return np.partition(group_maxima(scores, depth), -depth, axis=1)[:, -depth]


def select_candidates(
    scores: np.ndarray,
    cut: Cutoff,
    extra_ties: np.ndarray | int = 0,
    bound: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices for a small superset of the top scores. Columns must be in tie-break order.

    Of the columns tied at a row's cutoff, only the first are kept, plus ``extra_ties`` more if some may be
    filtered out later. ``bound`` is a known lower bound on each row's k-th best score.
    """
    if bound is None:
        bound = kth_score_lower_bound(scores, cut.depth)
    rows, columns = np.divmod(
        np.flatnonzero(scores > cut.floor(bound)[:, None]), scores.shape[1]
    )
    if cut.depth is None or len(rows) <= 2 * cut.depth * len(scores):
        return rows, columns
    is_tied = keys(scores[rows, columns]) == keys(bound)[rows]
    tie_counts = np.bincount(rows[is_tied], minlength=len(scores))
    tie_limits = np.cumsum(tie_counts) - tie_counts + cut.depth + extra_ties
    keep_mask = ~is_tied | (np.cumsum(is_tied) <= tie_limits[rows])
    return rows[keep_mask], columns[keep_mask]


def find_seen_indices(
    queries: pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query row and the position in ``ids`` of each ``seen`` movie."""
    if "seen" not in queries.column_names:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    offsets, seen_ids = ragged(queries["seen"])
    matches, positions = find_in_sorted(ids, column_to_numpy(seen_ids))
    return offsets_to_row_indices(offsets)[matches], positions


def filter_by_min_score(
    candidates: list[tuple], query_ids: np.ndarray, floor: np.ndarray
) -> Iterator[Hits]:
    """Filter ``(query rows, movie ids, scores)`` collected at lower thresholds to those above the final ``floor``."""
    if candidates:
        rows, movie_ids, scores = map(np.concatenate, zip(*candidates, strict=True))
        keep_mask = scores > floor[rows]
        yield {
            "id": query_ids[rows[keep_mask]],
            "movie_id": movie_ids[keep_mask],
            "rating": scores[keep_mask],
        }


def build_ranked_lists(
    scan_results: Iterator[Hits], cut: Cutoff
) -> Iterator[pa.RecordBatch]:
    """Convert a scan's hits into batches of ``id`` and sorted, truncated ``recommendations``."""
    buffer, count = [], 0
    for hits in scan_results:
        buffer.append(hits)
        count += len(hits["id"])
        if count >= BATCH_HITS:
            yield _to_list_batch(_concat_hits(buffer), cut)
            buffer, count = [], 0
    if count:
        yield _to_list_batch(_concat_hits(buffer), cut)


def build_top_k_over_shards(
    queries: pa.Table, shards: Iterable[pa.Table], cut: Cutoff, scan: Scan
) -> Iterator[pa.RecordBatch]:
    """Build top-k lists by scanning the movie shards sequentially.

    Each query's current k-th best score is passed in the ``bound`` column, which a scan may use to prune movies.
    """
    queries = queries.sort_by("id")
    ids = column_to_numpy(queries["id"])
    bound = np.full(len(queries), -np.inf)
    candidates = []
    for movies in shards:
        if shard_hits := list(
            scan(queries.append_column("bound", pa.array(bound)), movies, cut)
        ):
            hits = _filter_eligible(_concat_hits(candidates + shard_hits), cut)
            rows = np.searchsorted(ids, hits["id"])
            order = np.argsort(-hits["rating"])
            order = order[
                np.argsort(
                    rows[order].astype(np.min_scalar_type(len(ids))), kind="stable"
                )
            ]
            offsets = run_offsets(rows[order])
            kth_indices = order[offsets[:-1][np.diff(offsets) >= cut.k] + cut.k - 1]
            bound[rows[kth_indices]] = hits["rating"][kth_indices]
            is_candidate = hits["rating"] > cut.floor(bound)[rows]
            candidates = [{name: values[is_candidate] for name, values in hits.items()}]
            if is_candidate.sum() > 2 * cut.k * len(ids):
                candidates = [_rank_hits(candidates[0], cut)]
    if candidates:
        yield _to_list_batch(candidates[0], cut)


def build_unlimited_lists(
    queries: pa.Table, shards: Iterable[pa.Table], cut: Cutoff, scan: Scan
) -> Iterator[pa.RecordBatch]:
    """Build unlimited lists by scanning the movie shards sequentially. All hits stay in memory, so pass few queries."""
    if shard_hits := [hits for movies in shards for hits in scan(queries, movies, cut)]:
        hits = _concat_hits(shard_hits)
        shard_hits.clear()
        hits_by_query = (
            {name: values[indices] for name, values in hits.items()}
            for _, indices in groups(hits["id"])
        )
        yield from build_ranked_lists(hits_by_query, cut)


def _concat_hits(parts: list[Hits]) -> Hits:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _filter_eligible(hits: Hits, cut: Cutoff) -> Hits:
    is_eligible = keys(hits["rating"]) > keys(cut.above)
    if cut.skip_self:
        is_eligible &= hits["id"] != hits["movie_id"]
    return (
        hits
        if is_eligible.all()
        else {name: values[is_eligible] for name, values in hits.items()}
    )


def _rank_hits(hits: Hits, cut: Cutoff) -> Hits:
    """Sort hits by query, descending score and movie id, keeping the top ``cut.k`` per query if set."""
    order = np.lexsort((hits["movie_id"], -keys(hits["rating"]), hits["id"]))
    if cut.k is not None:
        offsets = run_offsets(hits["id"][order])
        order = order[concat_ranges(offsets[:-1], np.diff(offsets).clip(0, cut.k))]
    return {name: values[order] for name, values in hits.items()}


def _to_list_batch(hits: Hits, cut: Cutoff) -> pa.RecordBatch:
    ranked_hits = _rank_hits(_filter_eligible(hits, cut), cut)
    ids = ranked_hits.pop("id")
    offsets = run_offsets(ids)
    entries = pa.StructArray.from_arrays(list(ranked_hits.values()), list(ranked_hits))
    recommendations = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
    return pa.record_batch(
        {"id": ids[offsets[:-1]], "recommendations": recommendations}
    )
