"""Item-based recommendations without a model: the unrated movies most similar to a user's favourites.

Each favourite contributes a full list of candidates. Ratings are partitioned by user and candidate
scores are summed within the task, so the candidates are never exploded into rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from reelrank.functions.ratings import MIN_LIKED_RATING
from reelrank.operators.arrays import (
    column_to_numpy,
    offsets_to_row_indices,
    find_in_sorted,
    ragged,
    run_offsets,
)
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import hash_bucket, estimate_aggregation_tasks
from reelrank.operators.search.shortlists import Cutoff, Hits, keys, build_ranked_lists
from reelrank.operators.side_tables import (
    SideTable,
    SideTables,
    bucket_count,
    partition_by_bucket,
    should_use_side_table,
)
from reelrank.operators.vectors import LIST_LENGTH
from reelrank.sources.scratch import materialize

ENTRY_BYTES = 16
_RECOMMENDATIONS_SCHEMA = "id bigint, recommendations array<struct<movie_id: bigint, rating: double, because_id: bigint>>"


@dataclass(frozen=True)
class Neighbours:
    """Neighbour ``lists`` keyed by movie ``id``.

    Lists too large to broadcast are also written to the side table ``stored``, which has ``buckets`` buckets.
    """

    lists: DataFrame
    stored: SideTable | None
    buckets: int

    @classmethod
    def of(cls, lists: DataFrame) -> "Neighbours":
        """Materialize each ``movie_id``'s ``recommendations`` for reuse."""
        spark = lists.sparkSession
        lists = materialize(lists.withColumnRenamed("movie_id", "id"))
        size_bytes = ENTRY_BYTES * (
            lists.agg(F.sum(size("recommendations"))).first()[0] or 0
        )
        num_buckets = bucket_count(spark, size_bytes)
        side_table = (
            SideTables(spark).write(partition_by_bucket(lists, num_buckets))
            if should_use_side_table(spark, size_bytes)
            else None
        )
        return cls(lists, side_table, num_buckets)


def recommend_from_favourites(
    latest_ratings: DataFrame, neighbours: Neighbours, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by cosine similarity summed over their favourites' ``neighbours``.

    ``latest_ratings`` must have one rating per user and movie. An entry's ``because_id`` is the favourite
    that contributes most to its score.
    """
    side_table, cutoff = neighbours.stored, Cutoff(k)
    favourite_id = when(col("rating") >= MIN_LIKED_RATING, col("movie_id").cast("long"))
    rated = latest_ratings.select("user_id", "movie_id", favourite_id.alias("id"))
    if side_table is None:
        rated = lookup_join(rated, neighbours.lists, "id", "left")
    else:
        rated = rated.withColumn("bucket", hash_bucket(neighbours.buckets, "id"))

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_ranked_lists(
            (
                hits
                for table in _rebatch_by_user(batches)
                for hits in _candidates(table, side_table)
            ),
            cutoff,
        )

    by_user = rated.repartition(
        estimate_aggregation_tasks(latest_ratings.sparkSession, latest_ratings.count()),
        "user_id",
    )
    recommendations = by_user.sortWithinPartitions("user_id", "movie_id").mapInArrow(
        recommend, _RECOMMENDATIONS_SCHEMA
    )
    return recommendations.withColumnRenamed("id", "user_id")


def _rebatch_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by user into tables so that no user spans two tables."""
    pending = []
    for batch in filter(len, batches):
        if last_user_start := run_offsets(column_to_numpy(batch["user_id"]))[-2]:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_user_start)])
            pending = []
        pending.append(batch.slice(last_user_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _candidates(rated: pa.Table, side_table: SideTable | None) -> Iterator[Hits]:
    """Yield each user's unrated candidates with summed scores. Ties for ``because_id`` go to the first favourite."""
    liked_rows = np.flatnonzero(
        column_to_numpy(
            rated["recommendations" if side_table is None else "id"].is_valid()
        )
    )
    if side_table is None:
        neighbour_lists = rated["recommendations"].take(liked_rows)
    else:
        ids, buckets = (
            column_to_numpy(rated[name].take(liked_rows)) for name in ("id", "bucket")
        )
        matched, neighbour_lists = side_table.values(ids, buckets, "recommendations")
        liked_rows = liked_rows[matched]
    if not len(liked_rows):
        return
    user_ids, movie_ids, (offsets, entries) = (
        column_to_numpy(rated["user_id"]),
        column_to_numpy(rated["movie_id"]),
        ragged(neighbour_lists),
    )
    source_rows = liked_rows[offsets_to_row_indices(offsets)]
    candidate_ids = column_to_numpy(entries.field("movie_id"))
    scores = column_to_numpy(entries.field("rating"))

    movie_codes = column_to_numpy(
        pa.array(np.concatenate((movie_ids, candidate_ids))).dictionary_encode().indices
    )
    user_offsets = offsets_to_row_indices(run_offsets(user_ids)) * len(movie_codes)
    pair_keys = user_offsets[source_rows] + movie_codes[len(movie_ids) :]
    order = np.argsort(pair_keys, kind="stable")
    pair_keys = pair_keys[order]
    source_rows = source_rows[order]
    scores = scores[order]
    group_offsets = run_offsets(pair_keys)
    group_starts = group_offsets[:-1]
    score_keys = keys(scores)
    is_top_contributor = (
        score_keys
        == np.maximum.reduceat(score_keys, group_starts)[
            offsets_to_row_indices(group_offsets)
        ]
    )
    contributor_rows = np.minimum.reduceat(
        np.where(is_top_contributor, source_rows, len(movie_ids)), group_starts
    )
    hits = {
        "id": user_ids[contributor_rows],
        "movie_id": candidate_ids[order[group_starts]],
        "rating": np.add.reduceat(scores, group_starts),
        "because_id": movie_ids[contributor_rows],
    }
    _, already_rated = find_in_sorted(
        pair_keys[group_starts], user_offsets + movie_codes[: len(movie_ids)]
    )
    yield {name: np.delete(values, already_rated) for name, values in hits.items()}
