"""Connect all fingerprints within a Hamming radius, using one BK-tree per shard.

A single tree over all fingerprints would prune poorly, since nearly all distances are close to 32. Instead, the bits
are split into blocks. Two fingerprints within the radius differ in at most ``radius`` blocks, so they are bucketed
into cells by each combination of all but ``radius`` blocks. A typical cell is one shard, built and searched locally.
An oversized cell is split into several shards, whose trees are broadcast to the other shards of that cell.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from reelrank.llm.corpus import size_aware_join
from reelrank.llm.simhash.bk_trees import Forest
from reelrank.llm.simhash.components import union_sets
from reelrank.llm.words import slice_by_size
from reelrank.operators.arrays import column_to_numpy, offsets_to_row_indices, ragged
from reelrank.operators.partitioning import repartition_by_keys
from reelrank.sources.scratch import materialize

MAX_TREE_NODES = 2048
# Upper bound on the average number of unrelated fingerprints per cell.
CELL_SIZE = 64
# Worst-case number of (query, node) pairs that a task holds in memory at once.
NODE_VISITS_PER_CHUNK = 1 << 21
NODE_BYTES = 16


def find_similarity_edges(
    fingerprints: DataFrame, radius: int, tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints, with the same connectivity as all pairs within ``radius``."""
    masks = build_block_masks(fingerprints.count(), radius)
    cells = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    entries = fingerprints.select(
        "fingerprint", explode(array_distinct(array(*cells))).alias("cell")
    )
    skewed_cells = (
        entries.groupBy("cell")
        .agg(ceil(count("*") / tree_nodes).alias("parts"))
        .filter("parts > 1")
    )
    entries = size_aware_join(entries, skewed_cells, "cell", "left").fillna(
        {"parts": 1}
    )
    shards = entries.groupBy(
        "cell", "parts", pmod(xxhash64("fingerprint"), "parts").alias("part")
    )
    shard_nodes = shards.agg(collect_list("fingerprint").alias("nodes")).filter(
        "size(nodes) > 1 OR parts > 1"
    )
    schema = "cell long, parts long, part long, nodes array<long>, edges array<long>"
    trees = materialize(shard_nodes.mapInArrow(_build_bk_trees, schema))

    split_trees = trees.filter("parts > 1")
    earlier_shards = explode(
        transform(
            sequence(lit(0), col("part") - 1), lambda part: xxhash64("cell", part)
        )
    )
    query_shards = repartition_by_keys(split_trees.filter("part > 0"), "cell", "part")
    queries = query_shards.select(
        col("nodes").alias("queries"), earlier_shards.alias("shard")
    )
    targets = split_trees.select(
        xxhash64("cell", "part").alias("shard"), "nodes", "edges"
    )
    cross_shard = size_aware_join(
        queries, targets, "shard", payload_bytes=NODE_BYTES * size("nodes")
    ).drop("shard")
    searches = trees.select(
        col("nodes").alias("queries"), "nodes", "edges"
    ).unionByName(cross_shard)
    return searches.mapInArrow(
        lambda batches: (_find_spanning_edges(batch, radius) for batch in batches),
        "a long, b long",
    )


def build_block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``radius`` are equal under at least one.

    Larger inputs get more and wider masks to keep cells small. This does not affect which fingerprints are connected.
    """
    num_blocks = radius + 1
    while num_blocks < 64 and num_fingerprints > CELL_SIZE * 2 ** (
        64 * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, num_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = Forest.grow(*_to_uint64_lists(batch["nodes"]))
        nodes, edges = (
            pa.ListArray.from_arrays(forest.offsets, values.view(np.int64))
            for values in (forest.fingerprints, forest.edges)
        )
        yield batch.drop_columns("nodes").append_column("nodes", nodes).append_column(
            "edges", edges
        )


def _find_spanning_edges(searches: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Search each row's tree for its queries, merging matches with union-find so that pairs do not accumulate."""
    forest = Forest(
        *_to_uint64_lists(searches["nodes"]), _to_uint64_lists(searches["edges"])[1]
    )
    query_offsets, queries = _to_uint64_lists(searches["queries"])
    tree_ids = offsets_to_row_indices(query_offsets)
    values, inverse = np.unique(
        np.concatenate([queries, forest.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(values))
    for chunk in slice_by_size(
        np.diff(forest.offsets)[tree_ids], NODE_VISITS_PER_CHUNK
    ):
        query_idx, nodes = map(
            np.concatenate, zip(*forest.search(queries[chunk], tree_ids[chunk], radius))
        )
        union_sets(
            roots, inverse[chunk.start + query_idx], inverse[len(queries) + nodes]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    values = values.view(np.int64)
    return pa.record_batch({"a": values[non_roots], "b": values[roots[non_roots]]})


def _to_uint64_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets, values = ragged(column)
    return offsets, column_to_numpy(values).view(np.uint64)
