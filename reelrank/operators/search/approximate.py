"""Approximate search with an inverted file (IVF) index: movies are clustered into cells, and queries probe the best.

The probe count is calibrated by running an exact search for a sample of the queries and choosing the smallest
count that reaches the target recall on that sample. Nearby cells are packed into the same shard, and each
query is routed only to the shards that contain a cell it probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    transform,
    xxhash64,
)

from reelrank.limits import (
    TASK_BYTES,
    MAX_SCORES_PER_TASK,
    round_up_to_core_multiple,
    pieces,
)
from reelrank.operators.arrays import (
    chunks,
    number_duplicates,
    groups,
    matrix_to_list_column,
    list_column_to_matrix,
    column_to_numpy,
)
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import hash_bucket, replicate_rows
from reelrank.operators.ranking import explode_recommendations
from reelrank.operators.search.cells import Cells
from reelrank.operators.search.shortlists import (
    Cutoff,
    Hits,
    kth_score_lower_bound,
    select_candidates,
    filter_by_min_score,
)
from reelrank.operators.search.tiles import measure_sizes, search, search_tiles
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize

DEFAULT_RECALL = 0.96
# Sample one in this many queries for exact search, or more if needed to reach ``MIN_TRIAL_QUERIES``.
QUERIES_PER_TRIAL = 200
MIN_TRIAL_QUERIES = 512


@dataclass(frozen=True)
class Shards:
    """Range assignment of cells to ``count`` shards; each cell covers ``spans`` shards starting at ``first``."""

    count: int
    first: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, cells: Cells, num_shards: int) -> "Shards":
        """Assign each cell a shard range proportional to its fraction of the movies."""
        ends = np.cumsum(cells.shares) * num_shards
        starts = (ends - cells.shares * num_shards).astype(int).clip(max=num_shards - 1)
        return cls(
            num_shards,
            starts,
            (np.ceil(ends).astype(int).clip(max=num_shards) - starts).clip(min=1),
        )


def approximate_search(
    queries: DataFrame, movies: DataFrame, cut: Cutoff, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Approximate :func:`search` on dense ``features``, missing about ``1 - recall`` of the results. Scores are exact."""
    spark = queries.sparkSession
    query_size, movie_size = measure_sizes(queries, movies)
    if not query_size.rows or not movie_size.rows:
        return search(queries, movies, cut)
    cells, exact_pairs = run_concurrently(
        spark,
        lambda: Cells.fit(movies, queries, movie_size.rows),
        lambda: _sample_exact_pairs(queries, movies, cut, query_size.rows),
    )
    probes = _estimate_probe_count(cells, exact_pairs, recall)
    bytes_per_side = TASK_BYTES.of(spark) / 2
    shards = Shards.of(cells, pieces(movie_size.bytes, bytes_per_side))
    queries, movies = _assign_shards(queries, movies, cells, probes, shards)

    # Split each shard's queries into a number of blocks proportional to its query load.
    queries_per_shard = dict(queries.groupBy("shard").count().collect())
    shard_load = (
        np.array([queries_per_shard.get(shard, 0) for shard in range(shards.count)])
        / query_size.rows
    )
    tasks_per_full_load = max(
        query_size.bytes / bytes_per_side,
        query_size.rows
        * movie_size.rows
        / shards.count
        / MAX_SCORES_PER_TASK.of(spark),
    )
    block_counts = (
        np.ceil(
            shard_load
            / shard_load.sum()
            * round_up_to_core_multiple(
                spark, pieces(tasks_per_full_load * shard_load.sum(), 1)
            )
        )
        .astype(int)
        .clip(min=1)
    )
    first_tile = _array_literal(np.cumsum(block_counts) - block_counts)[col("shard")]
    num_blocks = _array_literal(block_counts)[col("shard")]

    movies = replicate_rows(
        movies, "block", int(block_counts.max()), by="shard", copies=num_blocks
    )
    return search_tiles(
        queries.select(
            "id", "features", (first_tile + hash_bucket(num_blocks, "id")).alias("tile")
        ),
        movies.select("id", "features", (first_tile + col("block")).alias("tile")),
        int(block_counts.sum()),
        cut,
        partial(_scan_cells, cells=cells, probes=probes),
        details=(),
        merge=shards.count > 1,
    )


def _sample_exact_pairs(
    queries: DataFrame, movies: DataFrame, cut: Cutoff, query_count: int
) -> DataFrame:
    """Run an exact search for a sample of the queries and return each result's ``query`` and ``movie`` vectors."""
    sample_interval = min(QUERIES_PER_TRIAL, max(1, query_count // MIN_TRIAL_QUERIES))
    sample_df = queries.filter(xxhash64("id", lit("trial")) % sample_interval == 0)
    results_df = materialize(
        explode_recommendations(
            search(sample_df, movies, cut), ["id"], "movie_id"
        ).select("id", "movie_id")
    )
    pairs_df = lookup_join(
        results_df, movies.selectExpr("id AS movie_id", "features AS movie"), "movie_id"
    )
    return pairs_df.join(sample_df.selectExpr("id", "features AS query"), "id")


def _estimate_probe_count(cells: Cells, exact_pairs: DataFrame, recall: float) -> int:
    """Return the smallest probe count that reaches ``recall`` on ``exact_pairs``, or the cell count if it is empty."""

    @arrow_udf("long")
    def probe_rank(queries: pa.Array, movies: pa.Array) -> pa.Array:
        return pa.array(
            cells.ahead_of_home(
                list_column_to_matrix(queries), list_column_to_matrix(movies)
            )
        )

    rank_counts = dict(
        exact_pairs.groupBy(probe_rank("query", "movie")).count().collect()
    )
    cumulative_hits = np.cumsum(
        [rank_counts.get(rank, 0) for rank in range(len(cells.centres))]
    )
    return (
        int(np.searchsorted(cumulative_hits, recall * cumulative_hits[-1])) + 1
        if rank_counts
        else len(cells.centres)
    )


def _assign_shards(
    queries: DataFrame, movies: DataFrame, cells: Cells, probes: int, shards: Shards
) -> tuple[DataFrame, DataFrame]:
    """Assign each movie to one ``shard`` of its cell, and replicate each query to all shards of its probed cells."""
    if shards.count == 1:
        return queries.withColumn("shard", lit(0)), movies.withColumn("shard", lit(0))

    @arrow_udf("int")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.array(cells.home(list_column_to_matrix(features)), pa.int32())

    @arrow_udf("array<int>")
    def select_probe_cells(features: pa.Array) -> pa.Array:
        return matrix_to_list_column(
            cells.best(list_column_to_matrix(features), probes).astype(np.int32)
        )

    starts = _array_literal(shards.first)
    spans = _array_literal(shards.spans)
    probed_shards = flatten(
        transform(
            "cells", lambda cell: sequence(starts[cell], starts[cell] + spans[cell] - 1)
        )
    )
    cell = col("cell")
    return (
        queries.withColumn("cells", select_probe_cells("features")).withColumn(
            "shard", explode(array_distinct(probed_shards))
        ),
        movies.withColumn("cell", assign_cell("features")).withColumn(
            "shard", starts[cell] + hash_bucket(spans[cell], "id")
        ),
    )


def _scan_cells(
    queries: pa.Table, movies: pa.Table, cut: Cutoff, cells: Cells, probes: int
) -> Iterator[Hits]:
    """Scan each query's best cell first, then use its k-th score to prune hits from the other probed cells."""
    ids = column_to_numpy(movies["id"])
    vectors = list_column_to_matrix(movies["features"])
    # Duplicate vectors share a cell, so only one cell's vectors need to be copied at a time.
    rows_by_cell = {
        cell: rows[number_duplicates(vectors[rows]) < cut.depth]
        for cell, rows in groups(cells.home(vectors))
    }
    max_cell_size = max(map(len, rows_by_cell.values()))
    for chunk in chunks(queries, max(max_cell_size, probes * cut.depth)):
        query_ids = column_to_numpy(chunk["id"])
        features = list_column_to_matrix(chunk["features"])
        bound = np.full(len(chunk), -np.inf)
        candidates = []
        for probed_cells in np.hsplit(cells.best(features, probes), [1]):
            for cell, flat_indices in groups(probed_cells.ravel()):
                if cell not in rows_by_cell:
                    continue
                query_rows = flat_indices // probed_cells.shape[1]
                movie_rows = rows_by_cell[cell]
                scores = features[query_rows] @ vectors.take(movie_rows, axis=0).T
                has_candidates = scores.max(axis=1) > cut.floor(bound[query_rows])
                query_rows = query_rows[has_candidates]
                scores = scores[has_candidates]
                bound[query_rows] = np.maximum(
                    bound[query_rows], kth_score_lower_bound(scores, cut.depth)
                )
                rows, columns = select_candidates(scores, cut, bound=bound[query_rows])
                candidates.append(
                    (query_rows[rows], ids[movie_rows[columns]], scores[rows, columns])
                )
        yield from filter_by_min_score(candidates, query_ids, cut.floor(bound))


def _array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(map(str, values.tolist()))})")
