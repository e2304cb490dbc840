"""Resumable ALS retraining, warm-started from the stored movie vectors."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from reelrank import tables
from reelrank.functions.ratings import is_valid_rating
from reelrank.operators import als
from reelrank.operators.als import DEFAULT_ITERATIONS, DEFAULT_REGULARISATION
from reelrank.operators.side_tables import SideTables
from reelrank.sources.inputs import Inputs
from reelrank.sources.models import store_vectors
from reelrank.sources.scratch import checkpoint, release_checkpoint
from reelrank.sources.warehouse import Warehouse

_REPORT_SCHEMA = pa.schema(
    {
        "iteration": pa.int32(),
        "rating_count": pa.int64(),
        "rmse": pa.float64(),
        "objective": pa.float64(),
    }
)


def als_warm_start(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    regularisation: float = DEFAULT_REGULARISATION,
) -> DataFrame:
    """Run ALS from the stored movie vectors, write UserVector and MovieVector, and return per-iteration metrics.

    After each iteration, the movie vectors and metrics are committed together to TrainingVector. A later run
    with the same ratings, initial vectors and hyperparameters resumes from that checkpoint; any other run starts
    over. The stored movie vectors are replaced last, so resuming also works when source and target are the same.
    """
    if iterations < 1 or regularisation <= 0:
        raise ValueError("iterations and regularisation must both be positive")
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    ratings = als.filter_ratings_with_vectors(
        inputs.ratings.filter(is_valid_rating()), inputs.movie_vectors
    )
    checksum_expr = F.sum(F.hash("user_id", "movie_id", "rating").cast("decimal(10,0)"))
    rating_count, sum_of_squares, ratings_checksum = ratings.agg(
        count("*"), F.sum(F.pow("rating", 2)), checksum_expr
    ).first()
    (vectors_checksum,) = inputs.movie_vectors.agg(
        bit_xor(xxhash64("movie_id", "features"))
    ).first()
    fingerprint = f"{rating_count}:{ratings_checksum}:{vectors_checksum}:{iterations}:{regularisation}"
    metadata = warehouse.version(tables.TRAINING_VECTOR).marks
    report = metadata["report"] if metadata.get("training") == fingerprint else []

    if pending_iterations := range(len(report) + 1, iterations + 1):
        by_user, by_movie = als.arrange(ratings, als.vector_bytes(inputs.movie_vectors))
        initial_vectors = (
            _stored(warehouse, "movie") if report else inputs.movie_vectors
        )
        with SideTables(spark) as side_tables:
            users = by_user.solve_given(
                initial_vectors.withColumnRenamed("movie_id", "id"),
                regularisation,
                side_tables,
            )
            for iteration in pending_iterations:
                # User vectors can be recomputed from movie vectors, so only the final iteration persists them.
                iterations_left = iterations - iteration
                users = users if iterations_left else checkpoint(users.drop("packed"))
                movies = side_tables.checkpoint(
                    by_movie.solve(
                        users, regularisation, side_tables, "double", with_features=True
                    )
                )
                snapshot = _with_kind(movies, "movie")
                snapshot = (
                    snapshot
                    if iterations_left
                    else snapshot.union(_with_kind(users, "user"))
                )
                report.append(
                    {
                        "iteration": iteration,
                        **_compute_error_metrics(
                            movies, rating_count, sum_of_squares, regularisation
                        ),
                    }
                )
                warehouse.replace(
                    tables.TRAINING_VECTOR,
                    snapshot,
                    {"training": fingerprint, "report": report},
                )
                warehouse.free_retired(tables.TRAINING_VECTOR)
                if iterations_left:
                    users = by_user.solve(
                        movies,
                        regularisation,
                        side_tables,
                        "double",
                        with_features=iterations_left == 1,
                    )
        for checkpointed_df in by_user.rows, by_movie.rows, users:
            release_checkpoint(checkpointed_df)

    trained_movies = _stored(warehouse, "movie")
    all_movies = trained_movies.union(
        inputs.movie_vectors.join(trained_movies, "movie_id", "left_anti")
    )
    store_vectors(warehouse, _stored(warehouse, "user"), all_movies)
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))


def _with_kind(vectors: DataFrame, kind: str) -> DataFrame:
    return vectors.drop("packed").withColumn("kind", lit(kind))


def _stored(warehouse: Warehouse, kind: str) -> DataFrame:
    vectors = warehouse.read(tables.TRAINING_VECTOR).filter(col("kind") == kind)
    return vectors.select(col("id").alias(f"{kind}_id"), "features")


def _compute_error_metrics(
    movies: DataFrame, rating_count: int, sum_of_squares: float, regularisation: float
) -> dict:
    if not rating_count:
        return {"rating_count": 0}
    squared_error, objective = als.compute_training_loss(
        movies, sum_of_squares, regularisation
    )
    return {
        "rating_count": rating_count,
        "rmse": math.sqrt(squared_error / rating_count),
        "objective": objective,
    }
