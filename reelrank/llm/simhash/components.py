"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from reelrank.operators.arrays import column_to_numpy
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (columns ``a``, ``b``) to a ``root`` that identifies its component.

    Each iteration ranks the nodes randomly, merges every node into the lowest-ranked node it is known to
    reach, and keeps the edges between the remaining nodes. Even a long chain therefore shrinks by a constant factor
    per iteration, and the edges of a high-degree node are reduced locally instead of being shuffled to one task.
    """
    edges, mappings = materialize(edges), []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_local_roots(edges, len(mappings))))
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, col("root")).drop("root")
        remaining = edges.filter(col("a") != col("b"))
        edges = materialize(
            remaining.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        composed = lookup_join(mapping, roots.toDF("root", "later"), "root", "left")
        roots = materialize(
            composed.select("node", coalesce("later", "root").alias("root"))
        )
    return roots


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place.

    On entry and on return, ``roots`` maps each element to the smallest member of its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single batch, ranking by a seeded hash."""

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.concatenate(
                [column_to_numpy(batch["a"]), column_to_numpy(batch["b"])]
            )
            ranks = np.concatenate(
                [column_to_numpy(batch["rank_a"]), column_to_numpy(batch["rank_b"])]
            )
            ranks, first_idx, inverse = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            roots = np.arange(len(ranks))
            union_sets(roots, *inverse.reshape(2, -1))
            yield pa.record_batch(
                {
                    "node": nodes[first_idx],
                    "root": nodes[first_idx[roots]],
                    "rank": ranks[roots],
                }
            )

    # XXH64 is injective on a single long, so no two nodes share a rank.
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    batch_roots = ranked.hint("rebalance", "a").mapInArrow(
        find_batch_roots, "node long, root long, rank long"
    )
    return batch_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))
