"""Item-item similarity: the cosine similarity between the columns of the rating matrix.

A self-join of the ratings would shuffle every movie pair of every user. Instead, each task is
assigned a block of movies and receives, once per user who rated any of them, that user's ratings as
one array (a *basket*). It sums the products in memory and returns only each movie's top neighbours.
A movie with too many raters is split across several tasks, whose partial sums Spark aggregates; long
baskets are sharded by movie.

With many tasks, a basket is replicated nearly once per movie it contains. For a large matrix, the
baskets are therefore written once to a side table, where each task looks up those of its movies' raters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, sqrt, struct

from reelrank.functions.scores import exceeds_threshold
from reelrank.limits import (
    TASK_BYTES,
    MAX_SCORES_PER_TASK,
    round_up_to_core_multiple,
    pieces,
)
from reelrank.operators.arrays import (
    ArrowColumn,
    groups,
    column_to_numpy,
    offsets_to_row_indices,
    ragged,
    concat_ranges,
)
from reelrank.operators.joins import find_hot_keys, lookup_join, salted_join
from reelrank.operators.matrix import build_rating_matrix
from reelrank.operators.partitioning import hash_bucket, repartition_by_index
from reelrank.operators.ranking import order_by_score_desc, top_k
from reelrank.operators.search.shortlists import Cutoff, select_candidates
from reelrank.operators.side_tables import (
    SideTables,
    bucket_count,
    partition_by_bucket,
    should_use_side_table,
)
from reelrank.operators.vectors import LIST_LENGTH
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize

ENTRY_BYTES = 16
# Number of copies of its baskets that a task holds in memory while reading them from a side table.
WORKING_COPIES = 2
# Use sort-based sparse accumulation when a movie has fewer products than this fraction of the tile's candidates.
SPARSE_DENSITY_THRESHOLD = 1 / 16

_PARTIAL_SUMS_SCHEMA = (
    "movie_id bigint, similar_id bigint, common_users bigint, score double"
)


@dataclass(frozen=True)
class Tiling:
    """Partitioning plan that splits source movies into ``blocks`` and candidate neighbours into ``shards``.

    A movie spans one more block for every ``raters_per_part`` raters. The baskets of ``heavy_users`` are
    too long for a single task to replicate to all blocks. ``size`` is the total size of all baskets in bytes.
    """

    shards: int
    blocks: int
    raters_per_part: int
    has_shared_movies: bool
    heavy_users: list[int]
    size: int

    @classmethod
    def of(cls, matrix: DataFrame) -> "Tiling":
        spark = matrix.sparkSession
        rater_counts, basket_sizes = (
            matrix.groupBy(key).count() for key in ("movie_id", "user_id")
        )
        (num_movies, num_entries, max_raters), (num_products, max_basket_size) = (
            run_concurrently(
                spark,
                rater_counts.agg(count("*"), F.sum("count"), F.max("count"))
                .fillna(0)
                .first,
                basket_sizes.agg(
                    F.sum(F.pow("count", 2)).alias("products"), F.max("count")
                )
                .fillna(0)
                .first,
            )
        )
        capacity = TASK_BYTES.of(spark) / ENTRY_BYTES
        shards = pieces(num_movies, 2 * math.sqrt(MAX_SCORES_PER_TASK.of(spark)))
        if should_use_side_table(spark, num_entries * ENTRY_BYTES):
            # Extra blocks add no replication here, and one task processes all shards of its block.
            blocks = round_up_to_core_multiple(
                spark, pieces(WORKING_COPIES * num_products / shards, capacity)
            )
        else:
            min_blocks = (
                pieces(num_products / shards, capacity)
                if num_entries / shards > capacity
                else 1
            )
            blocks = pieces(
                round_up_to_core_multiple(spark, min_blocks * shards), shards
            )
        # A rater adds num_products / num_entries basket entries on average; cap each movie at a quarter of a task.
        raters_per_part = pieces(
            capacity / 4 * shards * num_entries, max(num_products, 1)
        )
        heavy_threshold = int(capacity / blocks)
        heavy_users = (
            list(find_hot_keys(matrix, "user_id", heavy_threshold))
            if max_basket_size > heavy_threshold
            else []
        )
        return cls(
            shards,
            blocks,
            raters_per_part,
            max_raters > raters_per_part,
            heavy_users,
            num_entries * ENTRY_BYTES,
        )


def find_corated_movies(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each movie's top ``k`` neighbours by positive cosine similarity, with their number of common users."""
    cutoff = Cutoff(k, 0.0, skip_self=True)
    matrix = materialize(build_rating_matrix(ratings).drop("count"))
    tiling = Tiling.of(matrix)
    compute_sums = (
        _partial_sums_by_lookup
        if should_use_side_table(ratings.sparkSession, tiling.size)
        else _partial_sums_by_join
    )
    sums = compute_sums(_normalise_and_assign_blocks(matrix, tiling), tiling, cutoff)
    if tiling.has_shared_movies:
        sums = sums.groupBy("movie_id", "similar_id").agg(
            F.sum("common_users").alias("common_users"), F.sum("score").alias("score")
        )
    ranked = top_k(
        sums.filter(exceeds_threshold("score", 0.0)),
        ["movie_id"],
        order_by_score_desc("score", "similar_id"),
        k,
    )
    return ranked.select("movie_id", "pos", "similar_id", "common_users", "score")


def _normalise_and_assign_blocks(matrix: DataFrame, tiling: Tiling) -> DataFrame:
    """L2-normalise each movie's ratings into the ``unit`` column and assign each rating to a ``block``."""
    movie_stats = matrix.groupBy("movie_id").agg(
        sqrt(F.sum(F.pow("mean", 2))).alias("length"),
        ceil(count("*") / tiling.raters_per_part).alias("parts"),
    )
    block = (
        hash_bucket(tiling.blocks, "movie_id") + hash_bucket(col("parts"), "user_id")
    ) % tiling.blocks
    normalised = lookup_join(
        matrix, movie_stats.filter("length > 0"), "movie_id"
    ).withColumns(
        {
            "unit": col("mean") / col("length"),
            "is_shared": col("parts") > 1,
            "block": block,
        }
    )
    return normalised.select("user_id", "movie_id", "unit", "is_shared", "block")


def _partial_sums_by_lookup(
    placed: DataFrame, tiling: Tiling, cut: Cutoff
) -> DataFrame:
    """Compute each block's partial sums by looking up its raters' baskets in a side table, one shard at a time."""
    spark = placed.sparkSession
    num_shards = tiling.shards
    placed = materialize(placed.withColumnRenamed("user_id", "id"))
    num_buckets = bucket_count(spark, tiling.size)
    by_user = partition_by_bucket(placed, num_buckets).groupBy(
        "bucket", "id", hash_bucket(num_shards, "movie_id").alias("shard")
    )
    basket_table = SideTables(spark).write(
        by_user.agg(collect_list(struct("movie_id", "unit")).alias("cells")).selectExpr(
            f"shard * {num_buckets} + bucket AS bucket",
            "id",
            "struct(cells.movie_id, cells.unit) AS basket",
        )
    )

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ratings = pa.Table.from_batches(list(batches))
        user_ids, first_rows, user_idx = np.unique(
            column_to_numpy(block_ratings["id"]), return_index=True, return_inverse=True
        )
        for shard in range(num_shards):
            matched, baskets = basket_table.values(
                user_ids,
                shard * num_buckets
                + column_to_numpy(block_ratings["bucket"])[first_rows],
                "basket",
            )
            if len(matched):
                user_to_basket = np.full(len(user_ids), -1)
                user_to_basket[matched] = np.arange(len(matched))
                basket_idx = user_to_basket[user_idx]
                yield _compute_partial_sums(
                    block_ratings.filter(basket_idx >= 0),
                    basket_idx[basket_idx >= 0],
                    baskets,
                    cut,
                )

    partitioned = repartition_by_index(
        placed.withColumn("bucket", hash_bucket(num_buckets, "id")),
        "block",
        tiling.blocks,
    )
    return partitioned.groupBy("block").applyInArrow(sum_products, _PARTIAL_SUMS_SCHEMA)


def _partial_sums_by_join(placed: DataFrame, tiling: Tiling, cut: Cutoff) -> DataFrame:
    """Compute each tile's partial sums by joining every user's ratings in its block to their basket in its shard."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        offsets, tile_ratings = ragged(tile["owned"])
        yield _compute_partial_sums(
            pa.Table.from_struct_array(tile_ratings),
            offsets_to_row_indices(offsets),
            tile["basket"],
            cut,
        )

    block_ratings = placed.groupBy("user_id", "block").agg(
        collect_list(struct("movie_id", "unit", "is_shared")).alias("owned")
    )
    baskets = placed.groupBy(
        "user_id", hash_bucket(tiling.shards, "movie_id").alias("shard")
    ).agg(collect_list(struct("movie_id", "unit")).alias("cells"))
    baskets = baskets.selectExpr(
        "user_id", "shard", "struct(cells.movie_id, cells.unit) AS basket"
    )
    joined = salted_join(
        block_ratings,
        baskets,
        "user_id",
        dict.fromkeys(tiling.heavy_users, tiling.blocks),
        col("block"),
    )
    joined = joined.select(
        (col("shard") * tiling.blocks + col("block")).alias("tile"), "owned", "basket"
    )
    return (
        repartition_by_index(joined, "tile", tiling.shards * tiling.blocks)
        .groupBy("tile")
        .applyInArrow(sum_products, _PARTIAL_SUMS_SCHEMA)
    )


def _compute_partial_sums(
    ratings: pa.Table, basket_idx: np.ndarray, baskets: ArrowColumn, cut: Cutoff
) -> pa.RecordBatch:
    """Return the top candidates for movies confined to this block, and all partial sums for movies split across blocks.

    ``basket_idx`` maps each row of ``ratings`` to its user's entry in ``baskets``.
    """
    movie_ids, weights, is_shared = (
        column_to_numpy(ratings[name]) for name in ("movie_id", "unit", "is_shared")
    )
    (offsets, basket_movies), (_, basket_weights) = map(ragged, baskets.flatten())
    candidate_ids = np.sort(column_to_numpy(pc.unique(basket_movies)))
    candidate_idx = column_to_numpy(pc.index_in(basket_movies, pa.array(candidate_ids)))
    basket_weights = column_to_numpy(basket_weights)
    basket_sizes = np.diff(offsets)

    results = []
    for movie_id, row_idx in groups(movie_ids):
        sizes = basket_sizes[basket_idx[row_idx]]
        entry_idx = concat_ranges(offsets[basket_idx[row_idx]], sizes)
        similar_ids = candidate_ids
        bins = candidate_idx[entry_idx]
        if len(entry_idx) < SPARSE_DENSITY_THRESHOLD * len(candidate_ids):
            used_bins, bins = np.unique(bins, return_inverse=True)
            similar_ids = candidate_ids[used_bins]
        common_users = np.bincount(bins)
        scores = np.bincount(
            bins, basket_weights[entry_idx] * np.repeat(weights[row_idx], sizes)
        )
        selected = (
            np.flatnonzero(common_users)
            if is_shared[row_idx[0]]
            else select_candidates(scores[None], cut)[1]
        )
        selected = selected[similar_ids[selected] != movie_id]
        results.append(
            (
                np.full(len(selected), movie_id),
                similar_ids[selected],
                common_users[selected],
                scores[selected],
            )
        )
    names = ["movie_id", "similar_id", "common_users", "score"]
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results, strict=True)], names=names
    )
