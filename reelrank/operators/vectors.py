"""Rating predictions and recommendations from latent vectors, independent of how they were trained."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    broadcast,
    col,
    exists,
    greatest,
    isnotnull,
    size,
    try_divide,
    zip_with,
)

from reelrank.functions.scores import dot_product, l2_norm
from reelrank.limits import BROADCAST_BYTES
from reelrank.operators.arrays import list_column_to_matrix, column_to_numpy
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import is_auto_broadcastable
from reelrank.operators.ranking import exclude_movie, explode_recommendations
from reelrank.operators.search.approximate import approximate_search
from reelrank.operators.search.dense import scan_vectors
from reelrank.operators.search.shortlists import Cutoff, with_compact_scores
from reelrank.operators.search.tiles import TableSize, measure_sizes, search
from reelrank.operators.shared_model import SharedModel
from reelrank.operators.side_tables import SideTables, should_use_side_table

# Default number of recommendations per list.
LIST_LENGTH = 20
# Cosine similarity that two latent vectors must exceed to be considered similar.
VECTOR_THRESHOLD = 0.2
# Longer vectors use NumPy, because Spark would take seconds to compile the unrolled dot product.
MAX_COMPILED_LENGTH = 64


def predict(
    pairs: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    how: str = "left",
    movie_size: TableSize | None = None,
    tables: SideTables | None = None,
) -> DataFrame:
    """Add an unclipped ``prediction`` and a ``has_user`` flag (the user has a vector) to each user-movie pair.

    Rows with a missing vector get a null prediction, or are dropped if ``how`` is inner. Movie vectors are
    broadcast when small enough, which avoids a second shuffle of the rows with their user vectors attached.
    Larger models are written to side ``tables``. Pass ``movie_size`` to skip measuring the movie vectors.
    """
    spark = pairs.sparkSession
    movie_features = movies.select("movie_id", col("features").alias("traits"))
    movie_bytes = (
        0
        if is_auto_broadcastable(movie_features)
        else (movie_size or measure_sizes(movies)[0]).bytes
    )
    if should_use_side_table(spark, movie_bytes):
        return SharedModel.write(users, movies, tables or SideTables(spark)).predict(
            pairs, how
        )
    with_user = lookup_join(
        pairs, users.select("user_id", col("features").alias("taste")), "user_id", how
    )
    if movie_bytes <= BROADCAST_BYTES.of(spark):
        joined = with_user.join(broadcast(movie_features), "movie_id", how)
    else:
        joined = lookup_join(
            with_user, movie_features, "movie_id", how, keys_from=pairs
        )
    joined = joined.select(
        *pairs.columns, isnotnull("taste").alias("has_user"), "taste", "traits"
    )
    if (dimension := get_vector_dimension(movies)) <= MAX_COMPILED_LENGTH:
        return joined.withColumn(
            "prediction", dot_product("taste", "traits", dimension)
        ).drop("taste", "traits")
    return joined.mapInArrow(
        _with_dot_products, joined.schema[:-2].add("prediction", "double")
    )


def recommend_for_users(
    users: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    threshold: float = 0.0,
    movie_size: TableSize | None = None,
) -> DataFrame:
    """Return each user's top ``k`` predictions above ``threshold``, excluding ``seen`` user-movie pairs."""
    excluded_pairs = (
        None if seen is None else seen.select(col("user_id").alias("id"), "movie_id")
    )
    recs = search(
        _select_id_and_features(users, "user_id"),
        _select_id_and_features(movies, "movie_id"),
        Cutoff(k, threshold),
        excluded_pairs,
        movie_size=movie_size,
    )
    return recs.withColumnRenamed("id", "user_id")


def recommend_for_requests(
    requests: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
    movie_size: TableSize | None = None,
) -> DataFrame:
    """Return the user's top ``k`` recommendations for each request, excluding the movie on the requested page.

    Each user is scored once across all their requests, with one extra candidate in case that movie is removed.
    """
    requesting_users = users.join(
        requests.select("user_id").distinct(), "user_id", "left_semi"
    )
    joined = lookup_join(
        requests,
        recommend_for_users(requesting_users, movies, k + 1, movie_size=movie_size),
        "user_id",
    )
    recs = joined.withColumn(
        "recommendations", F.slice(exclude_movie("movie_id"), 1, k)
    )
    return explode_recommendations(recs, ["request_id", "user_id"], "recommended_id")


def find_nearest_movies(
    movies: DataFrame,
    k: int | None = None,
    threshold: float = VECTOR_THRESHOLD,
    compact: bool = False,
) -> DataFrame:
    """Return each movie's top ``k`` neighbours with cosine similarity above ``threshold``, or all if ``k`` is None.

    With ``compact``, scores take less storage and are unchanged to the nine decimal places used for ranking.
    """
    unit_vectors = directions(movies)
    scan = with_compact_scores(scan_vectors) if compact else scan_vectors
    return search(
        unit_vectors, unit_vectors, Cutoff(k, threshold, skip_self=True), scan=scan
    ).withColumnRenamed("id", "movie_id")


def approx_recommend_for_users(
    users: DataFrame, movies: DataFrame, k: int, recall: float
) -> DataFrame:
    """Approximate :func:`recommend_for_users` at roughly the given ``recall``. Returned scores are exact."""
    recs = approximate_search(
        _select_id_and_features(users, "user_id"),
        _select_id_and_features(movies, "movie_id"),
        Cutoff(k, 0.0),
        recall,
    )
    return recs.withColumnRenamed("id", "user_id")


def approx_find_nearest_movies(
    movies: DataFrame, k: int, recall: float, threshold: float
) -> DataFrame:
    """Approximate :func:`find_nearest_movies` at roughly the given ``recall``. Returned similarities are exact."""
    unit_vectors = directions(movies)
    neighbours = approximate_search(
        unit_vectors, unit_vectors, Cutoff(k, threshold, skip_self=True), recall
    )
    return neighbours.withColumnRenamed("id", "movie_id")


def directions(movies: DataFrame) -> DataFrame:
    """Return ``id`` and L2-normalised ``features``, so dot products are cosine similarities. Drops zero vectors."""
    vectors = _select_id_and_features(movies, "movie_id").filter(
        exists("features", lambda value: value != 0)
    )
    # Scale by the largest absolute value first to avoid overflow or underflow when computing the norm.
    for divisor in greatest(array_max("features"), -array_min("features")), l2_norm(
        "features"
    ):
        divisors = array_repeat(divisor, size("features"))
        vectors = vectors.withColumn(
            "features", zip_with("features", divisors, try_divide)
        )
    return vectors


def get_vector_dimension(vectors: DataFrame) -> int:
    """Return the length of the ``features`` vectors, or 1 if the DataFrame is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else 1


def _select_id_and_features(vectors: DataFrame, id_column: str) -> DataFrame:
    return vectors.select(col(id_column).alias("id"), "features")


def _with_dot_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the user and movie vector columns with their dot product, or null if either is missing."""
    for batch in batches:
        has_vectors = column_to_numpy(batch["taste"].is_valid()) & column_to_numpy(
            batch["traits"].is_valid()
        )
        products = np.zeros(len(batch))
        if has_vectors.any():
            user_matrix, movie_matrix = (
                list_column_to_matrix(batch[name].filter(has_vectors))
                for name in ("taste", "traits")
            )
            products[has_vectors] = np.multiply(
                user_matrix, movie_matrix, dtype=np.float64
            ).sum(axis=1)
        yield batch.drop_columns(["taste", "traits"]).append_column(
            "prediction", pa.array(products, mask=~has_vectors)
        )
