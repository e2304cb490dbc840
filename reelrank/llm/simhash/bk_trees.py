"""Vectorized construction and search of many BK-trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query is at distance
``d`` from the node, all matching descendants are under the edges from ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelrank.llm.words import lengths_to_offsets
from reelrank.operators.arrays import offsets_to_row_indices, concat_ranges

# Entry ``d`` is the bitmask that selects the edges at distances 1 to ``d``.
EDGE_MASKS_BY_DISTANCE = np.array(
    [(1 << distance) - 1 for distance in range(65)], np.uint64
)


@dataclass(frozen=True)
class Forest:
    """BK-trees stored in level order, siblings sorted by distance. Tree ``t`` spans ``offsets[t]:offsets[t + 1]``.

    Bit ``d - 1`` of a node's ``edges`` is set if it has a child at distance ``d``. This determines the index of
    every child, so a tree needs no pointers and can be serialized as two arrays.
    """

    offsets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, offsets: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build one tree per segment of ``fingerprints``. Segments must be non-empty and free of duplicates."""
        tree_ids = offsets_to_row_indices(offsets)
        edges = np.zeros(len(fingerprints), np.uint64)
        levels = [offsets[:-1]]
        pending = np.delete(np.arange(len(fingerprints)), offsets[:-1])
        parent_idx = tree_ids[pending]
        while len(pending):
            # ``parent_idx`` holds the index, within the last level, of the node each pending fingerprint is under.
            parents = levels[-1][parent_idx]
            distances = _popcount(fingerprints[pending] ^ fingerprints[parents])
            # The first fingerprint for each (parent, distance) becomes the child; the rest descend another level.
            _, first_idx, parent_idx = np.unique(
                parent_idx * 65 + distances, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(
                edges,
                parents[first_idx],
                np.uint64(1) << (distances[first_idx] - 1).astype(np.uint64),
            )
            levels.append(pending[first_idx])
            pending = np.delete(pending, first_idx)
            parent_idx = np.delete(parent_idx, first_idx)
        order = np.concatenate(levels)
        order = order[np.argsort(tree_ids[order], kind="stable")]
        return cls(offsets, fingerprints[order], edges[order])

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree, yielding the query and node indices of matches within ``radius`` per level."""
        query_idx = np.arange(len(queries))
        nodes = self.offsets[tree_ids]
        while len(query_idx):
            distances = _popcount(queries[query_idx] ^ self.fingerprints[nodes])
            is_match = distances <= radius
            yield query_idx[is_match], nodes[is_match]
            edges = self.edges[nodes]
            n_skip = _popcount(
                edges & EDGE_MASKS_BY_DISTANCE[np.maximum(distances - radius - 1, 0)]
            )
            n_visit = (
                _popcount(
                    edges & EDGE_MASKS_BY_DISTANCE[np.minimum(distances + radius, 64)]
                )
                - n_skip
            )
            query_idx = np.repeat(query_idx, n_visit)
            nodes = concat_ranges(self._first_children[nodes] + n_skip, n_visit)

    @cached_property
    def _first_children(self) -> np.ndarray:
        """Index of each node's first child: the child count of all earlier nodes, plus one root per tree so far."""
        return (
            lengths_to_offsets(_popcount(self.edges))[:-1]
            + offsets_to_row_indices(self.offsets)
            + 1
        )


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values).astype(np.int64)
