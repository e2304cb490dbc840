"""Distributed exact search.

Movies are hash-partitioned into *shards* and queries into *blocks*, both of bounded size. Each
(block, shard) pair is a *tile*, which one task scores with matrix products and reduces to ranked lists.
Only those lists leave the task; with several shards, Spark merges them as whole arrays. Nothing is
collected or broadcast, and hashing by id keeps tiles balanced even when many vectors are identical.

Tiling replicates every query to all shards and every movie to all blocks. For top-k searches, a large
movie table is instead written once as a side table, which each query block scans. Unlimited searches need
many blocks and produce long lists, so they use a side table as soon as the replicated data would be large.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, size

from reelrank.functions.scores import l2_norm
from reelrank.limits import (
    MAX_PARTITIONS,
    TASK_BYTES,
    MAX_SCORES_PER_TASK,
    round_up_to_core_multiple,
    pieces,
)
from reelrank.operators.arrays import chunks, coalesce_batches
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import (
    hash_bucket,
    repartition_by_index,
    replicate_rows,
)
from reelrank.operators.ranking import merge_recommendations
from reelrank.operators.search.dense import scan_vectors
from reelrank.operators.search.shortlists import (
    Cutoff,
    Scan,
    build_top_k_over_shards,
    build_ranked_lists,
    build_unlimited_lists,
)
from reelrank.operators.side_tables import (
    FILES_PER_TASK,
    SideTables,
    partition_by_bucket,
    partition_by_range,
    should_use_side_table,
)

# Approximate cost of emitting a pair relative to scoring it.
LISTING_COST = 64
# Estimated task memory per row and per element of each vector column.
ROW_BYTES = 32
ENTRY_BYTES = {"features": 8, "weights": 32}
# Fraction of task memory for one batch of queries; their matches take several times as much.
QUERY_SHARE = 1 / 64


class TableSize(NamedTuple):
    """Row count and estimated in-memory size of a vector table."""

    rows: int = 0
    bytes: int = 0


def search(
    queries: DataFrame,
    movies: DataFrame,
    cutoff: Cutoff,
    seen: DataFrame | None = None,
    scan: Scan = scan_vectors,
    details: Sequence[str] = (),
    movie_size: TableSize | None = None,
) -> DataFrame:
    """Return the ``id`` and ranked ``recommendations`` of each query that has a match.

    Both inputs need a unique ``id`` and the columns that ``scan`` reads. The ``(id, movie_id)`` pairs
    in ``seen`` are excluded before the cutoff is applied. ``details`` names additional scores from the scan.
    To search the same movies repeatedly, call :func:`measure_sizes` once and pass their size as ``movie_size``.
    """
    spark = queries.sparkSession
    query_size, catalogue_size = (
        measure_sizes(queries, movies)
        if movie_size is None
        else (*measure_sizes(queries), movie_size)
    )
    if (
        cutoff.k is None
        and seen is None
        and should_search_unlimited(spark, query_size.rows, catalogue_size)
    ):
        return search_unlimited(
            queries, movies, cutoff, scan, query_size.rows, catalogue_size, details
        )
    max_side_bytes = TASK_BYTES.of(spark) / 2
    max_tile_scores = MAX_SCORES_PER_TASK.of(spark) / (
        LISTING_COST if cutoff.k is None else 1
    )
    num_shards = max(
        pieces(catalogue_size.bytes, max_side_bytes),
        pieces(catalogue_size.rows, 2 * math.sqrt(MAX_SCORES_PER_TASK.of(spark))),
    )
    replicated_bytes = max(catalogue_size.bytes, (num_shards - 1) * query_size.bytes)
    if (
        cutoff.k is not None
        and not details
        and movie_size is None
        and should_use_side_table(spark, replicated_bytes)
    ):
        return _search_side_table(
            queries, movies, cutoff, seen, scan, query_size, catalogue_size
        )
    num_blocks = max(
        pieces(query_size.bytes, max_side_bytes),
        pieces(query_size.rows * catalogue_size.rows / num_shards, max_tile_scores),
    )
    num_blocks = pieces(
        round_up_to_core_multiple(spark, num_blocks * num_shards), num_shards
    )

    queries = replicate_rows(
        queries.withColumn("block", hash_bucket(num_blocks, "id")),
        "shard",
        num_shards,
        by="block",
    )
    if seen is not None:
        # Keep only each shard's own movies, which bounds the set size however many movies a user has seen.
        seen_in_catalogue = lookup_join(
            seen, movies.select(col("id").alias("movie_id")), "movie_id", "left_semi"
        )
        seen_by_shard = seen_in_catalogue.groupBy(
            "id", hash_bucket(num_shards, "movie_id").alias("shard")
        )
        queries = queries.join(
            seen_by_shard.agg(collect_set("movie_id").alias("seen")),
            ["id", "shard"],
            "left",
        )
    movies = replicate_rows(
        movies.withColumn("shard", hash_bucket(num_shards, "id")),
        "block",
        num_blocks,
        by="shard",
    )
    tile_index = col("shard") * num_blocks + col("block")
    queries, movies = (
        df.withColumn("tile", tile_index).drop("shard", "block")
        for df in (queries, movies)
    )
    return search_tiles(
        queries,
        movies,
        num_shards * num_blocks,
        cutoff,
        scan,
        details,
        merge=num_shards > 1,
    )


def _search_side_table(
    queries: DataFrame,
    movies: DataFrame,
    cutoff: Cutoff,
    seen: DataFrame | None,
    scan: Scan,
    query_size: TableSize,
    catalogue_size: TableSize,
) -> DataFrame:
    """Run a top-k search against a side table. Each query is shuffled once and fully ranked in a single task."""
    spark = queries.sparkSession
    task_bytes = TASK_BYTES.of(queries.sparkSession)
    # Sort by descending norm: high-norm vectors set a score threshold that most low-norm ones cannot reach.
    # Term weights are partitioned by profile so that a profile is not rescored in every shard.
    sort_key = -l2_norm("features") if "features" in movies.columns else col("profile")
    side_table = SideTables(spark).write(
        partition_by_range(
            movies, pieces(catalogue_size.bytes * FILES_PER_TASK, task_bytes), sort_key
        )
    )
    # Every block reads all shards, so blocks do not shrink below one query batch as the catalogue grows.
    batch_bytes = task_bytes * QUERY_SHARE
    num_blocks = min(
        pieces(query_size.rows * catalogue_size.rows, MAX_SCORES_PER_TASK.of(spark)),
        pieces(query_size.bytes, batch_bytes),
    )
    num_blocks = min(
        round_up_to_core_multiple(
            spark, max(num_blocks, pieces(2 * query_size.bytes, task_bytes))
        ),
        MAX_PARTITIONS,
    )
    queries = queries.repartition(num_blocks, "id")
    if seen is not None:
        seen_sets = (
            seen.dropna()
            .repartition(num_blocks, "id")
            .groupBy("id")
            .agg(collect_set("movie_id").alias("seen"))
        )
        queries = queries.join(seen_sets, "id", "left")

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_batch in coalesce_batches(batches, batch_bytes):
            yield from build_top_k_over_shards(
                query_batch, side_table.parts(), cutoff, scan
            )

    return queries.mapInArrow(search_block, _list_schema(()))


def should_search_unlimited(
    spark: SparkSession, num_lists: int, catalogue_size: TableSize
) -> bool:
    """Return whether ``num_lists`` unlimited lists warrant :func:`search_unlimited` and the shared folder supports it."""
    return should_use_side_table(
        spark,
        _count_output_blocks(spark, num_lists, catalogue_size) * catalogue_size.bytes,
    )


def search_unlimited(
    queries: DataFrame,
    movies: DataFrame,
    cutoff: Cutoff,
    scan: Scan,
    num_lists: int,
    catalogue_size: TableSize,
    details: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`search`, but without a length limit. The movies are written once, and results are never shuffled.

    Tasks are sized for an output of ``num_lists`` lists. Each query's ``passthrough_cols`` are returned with its list,
    which saves the caller a join.
    """
    spark = queries.sparkSession
    task_bytes = TASK_BYTES.of(queries.sparkSession)
    side_table = SideTables(spark).write(
        partition_by_bucket(
            movies, pieces(catalogue_size.bytes * FILES_PER_TASK, task_bytes)
        )
    )
    num_blocks = min(
        round_up_to_core_multiple(
            spark, _count_output_blocks(spark, num_lists, catalogue_size)
        ),
        MAX_PARTITIONS,
    )

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_batch in (
            chunk
            for batch in batches
            for chunk in chunks(pa.table(batch), catalogue_size.rows)
        ):
            for results in build_unlimited_lists(
                query_batch, side_table.parts(), cutoff, scan
            ):
                query_indices = pc.index_in(results["id"], query_batch["id"])
                for name in passthrough_cols:
                    results = results.append_column(
                        name, query_batch[name].take(query_indices).combine_chunks()
                    )
                yield results

    schema = [
        _list_schema(details),
        *(
            f"{name} {queries.schema[name].dataType.simpleString()}"
            for name in passthrough_cols
        ),
    ]
    return queries.repartition(num_blocks, "id").mapInArrow(
        search_block, ", ".join(schema)
    )


def _count_output_blocks(
    spark: SparkSession, num_lists: int, catalogue_size: TableSize
) -> int:
    return pieces(
        num_lists * catalogue_size.rows * LISTING_COST, MAX_SCORES_PER_TASK.of(spark)
    )


def _list_schema(details: Sequence[str]) -> str:
    struct_fields = ", ".join(
        ["movie_id: bigint", *(f"{name}: double" for name in ("rating", *details))]
    )
    return f"id bigint, recommendations array<struct<{struct_fields}>>"


def search_tiles(
    queries: DataFrame,
    movies: DataFrame,
    num_tiles: int,
    cutoff: Cutoff,
    scan: Scan,
    details: Sequence[str],
    merge: bool,
) -> DataFrame:
    """Run ``scan`` on rows grouped by their ``tile`` column. Set ``merge`` if a query can be in several tiles.

    Each tile's movies are sorted first and held in memory, while its queries are streamed in batches.
    """
    batch_bytes = TASK_BYTES.of(queries.sparkSession) * QUERY_SHARE

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_movies, query_batches = _split_movies_and_queries(batches)
        for tile_queries in coalesce_batches(query_batches, batch_bytes):
            if pc.any(tile_queries["is_movie"]).as_py():
                raise RuntimeError("a tile's movies must come before its queries")
            if len(tile_movies):
                yield from build_ranked_lists(
                    scan(tile_queries.combine_chunks(), tile_movies, cutoff), cutoff
                )

    combined = queries.withColumn("is_movie", lit(False)).unionByName(
        movies.withColumn("is_movie", lit(True)), allowMissingColumns=True
    )
    ordered = repartition_by_index(combined, "tile", num_tiles).sortWithinPartitions(
        "tile", desc("is_movie")
    )
    ranked_lists = ordered.groupBy("tile").applyInArrow(
        search_tile, _list_schema(details)
    )
    return (
        merge_recommendations(ranked_lists, "id", cutoff.k) if merge else ranked_lists
    )


def _split_movies_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, Iterator[pa.RecordBatch]]:
    """Return a tile's leading movie rows, sorted by id, and a lazy iterator over the remaining batches."""
    movie_batches, remainder = [], []
    for batch in batches:
        num_movies = batch["is_movie"].true_count
        movie_batches.append(batch.slice(0, num_movies))
        if num_movies < len(batch):
            remainder.append(batch.slice(num_movies))
            break
    # Sorting would concatenate the batches anyway, but would keep them in memory alongside both copies.
    movie_table = pa.Table.from_batches(movie_batches).combine_chunks()
    movie_batches.clear()
    return movie_table.sort_by("id"), chain(remainder, batches)


def measure_sizes(*dfs: DataFrame) -> list[TableSize]:
    """Return the size of each DataFrame, computed in a single job. A DataFrame passed twice is read once."""

    def estimate_row_bytes(index: int, df: DataFrame) -> DataFrame:
        vector_bytes = [
            size(name) * width
            for name, width in ENTRY_BYTES.items()
            if name in df.columns
        ]
        return df.select(
            lit(index).alias("side"), sum(vector_bytes, lit(ROW_BYTES)).alias("bytes")
        )

    unique_dfs = list(dict.fromkeys(dfs))
    row_sizes = reduce(
        DataFrame.union,
        (estimate_row_bytes(index, df) for index, df in enumerate(unique_dfs)),
    )
    totals = row_sizes.groupBy("side").agg(count("*"), F.sum("bytes")).collect()
    sizes = {
        unique_dfs[index]: TableSize(num_rows, num_bytes)
        for index, num_rows, num_bytes in totals
    }
    return [sizes.get(df, TableSize()) for df in dfs]
