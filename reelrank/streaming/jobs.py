"""Structured Streaming jobs.

Each job reads new files from the ``inbox`` directory, loads any static tables from ``source``,
writes its output tables to ``target`` and returns the resulting snapshot. By default it processes
the available files and stops; with a trigger interval in ``every``, such as "1 minute", it runs
continuously. No job uses a watermark, so late ratings are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    sqrt,
    struct,
    try_divide,
)

from reelrank import tables
from reelrank.functions.calendar import year_month
from reelrank.operators import trending, vectors
from reelrank.operators.favourites import Neighbours, recommend_from_favourites
from reelrank.operators.joins import lookup_join
from reelrank.operators.merging import get_latest_ratings
from reelrank.operators.ranking import explode_recommendations
from reelrank.operators.search.tiles import measure_sizes
from reelrank.operators.shared_model import SharedModel
from reelrank.operators.side_tables import SideTables, should_use_side_table
from reelrank.operators.statistics import (
    sum_by_keys,
    compute_monthly_totals,
    compute_movie_totals,
    join_movie_titles,
)
from reelrank.operators.vectors import LIST_LENGTH
from reelrank.session import run_concurrently
from reelrank.sources import delivery
from reelrank.sources.inputs import Inputs
from reelrank.sources.scratch import materialize
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.runner import (
    MicroBatch,
    read_parquet_stream,
    create_file_stream_reader,
    deduplicate_stream,
    run_stream,
)


def stream_ratings_ingest(
    spark: SparkSession, inbox: str, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Ingest CSV files, appending complete records to Rating and the rest, as raw strings, to RecordQuarantine."""
    warehouse = Warehouse(spark, target)
    file_spec = delivery.RATINGS
    lines = (
        create_file_stream_reader(spark)
        .schema(file_spec.file_schema)
        .options(**delivery.WHOLE_LINES)
        .csv(inbox)
    )
    raw_records = delivery.with_text_fields(
        lines.select("*", "_metadata.file_path").toDF("line", "file_name"), file_spec
    )
    typed_struct = struct(
        *(value.alias(name) for name, value in delivery.typed_fields(file_spec).items())
    )
    records = raw_records.withColumn("typed", typed_struct)
    is_complete = expr(
        " AND ".join(f"typed.{name} IS NOT NULL" for name in file_spec.table.columns)
    )

    def write_batch(batch: MicroBatch) -> None:
        run_concurrently(
            spark,
            lambda: batch.append(
                tables.RATING, batch.rows.filter(is_complete).select("typed.*")
            ),
            lambda: batch.append(
                tables.RECORD_QUARANTINE, batch.rows.filter(~is_complete)
            ),
        )

    run_stream(records, warehouse, "ratings_ingest", write_batch, every)
    return warehouse.read_or_empty(tables.RATING)


def stream_top_hot_movies(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each movie's running rating count and mean into TopHotMovie."""
    warehouse = Warehouse(spark, target)
    movies = Inputs(spark, source).movies

    def write_batch(batch: MicroBatch) -> None:
        batch.upsert(tables.TOP_HOT_MOVIE, join_movie_titles(batch.rows, movies))

    run_stream(
        compute_movie_totals(read_parquet_stream(spark, inbox, tables.RATING)),
        warehouse,
        "top_hot_movies",
        write_batch,
        every,
    )
    return warehouse.read_or_empty(tables.TOP_HOT_MOVIE)


def stream_hot_movies_month(
    spark: SparkSession, inbox: str, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Upsert monthly rating counts into HotMovieMonth. A late rating updates the month of its event time."""
    warehouse = Warehouse(spark, target)
    table = tables.HOT_MOVIE_MONTH
    counts = table.conform(
        compute_monthly_totals(
            read_parquet_stream(spark, inbox, tables.RATING).dropna(
                subset=["movie_id", "ts"]
            )
        )
    )
    run_stream(
        counts,
        warehouse,
        "hot_movies_month",
        lambda batch: batch.upsert(table, batch.rows),
        every,
    )
    return warehouse.read_or_empty(table).select("movie_id", "yearmonth", "count")


def stream_latest_ratings(
    spark: SparkSession, inbox: str, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie into LatestRating. Older and duplicate rows never overwrite it."""
    warehouse = Warehouse(spark, target)
    table = tables.LATEST_RATING
    latest_ratings = get_latest_ratings(
        read_parquet_stream(spark, inbox, tables.RATING)
    )
    run_stream(
        latest_ratings,
        warehouse,
        "latest_ratings",
        lambda batch: batch.upsert(table, batch.rows),
        every,
    )
    return warehouse.read_or_empty(table)


def stream_trending_movies(
    spark: SparkSession, inbox: str, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain counts per one-week sliding window in WeekCount, and each window's most-rated movies in TrendingMovie."""
    warehouse = Warehouse(spark, target)
    ratings = deduplicate_stream(
        read_parquet_stream(spark, inbox, tables.RATING).dropna(
            subset=["movie_id", "ts"]
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        updated_counts = trending.unpack_window_counts(batch.rows)
        top_movies = warehouse.read_or_empty(tables.TRENDING_MOVIE)
        run_concurrently(
            spark,
            lambda: batch.upsert(tables.WEEK_COUNT, updated_counts),
            lambda: batch.replace(
                tables.TRENDING_MOVIE,
                trending.update_top_movies(top_movies, updated_counts),
            ),
        )

    run_stream(
        trending.compute_packed_window_counts(ratings),
        warehouse,
        "trending_movies",
        write_batch,
        every,
    )
    return warehouse.read_or_empty(tables.TRENDING_MOVIE)


def stream_model_error(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the stored model's monthly prediction coverage and RMSE in ModelError, to show when retraining is due."""
    warehouse = Warehouse(spark, target)
    inputs = Inputs(spark, source)
    table = tables.MODEL_ERROR
    (movie_size,) = measure_sizes(inputs.movie_vectors)
    if should_use_side_table(spark, movie_size.bytes):
        predict = SharedModel.write(
            inputs.user_vectors, inputs.movie_vectors, SideTables(spark)
        ).predict
    else:
        predict = partial(
            vectors.predict,
            users=inputs.user_vectors,
            movies=inputs.movie_vectors,
            movie_size=movie_size,
        )

    def write_batch(batch: MicroBatch) -> None:
        batch_totals = (
            predict(batch.rows)
            .groupBy(year_month("ts").alias("yearmonth"))
            .agg(
                count("*").alias("rating_count"),
                count("prediction").alias("scored_rows"),
                F.sum(F.pow(col("rating") - col("prediction"), 2)).alias(
                    "squared_error"
                ),
            )
        )
        monthly_totals = sum_by_keys(
            batch_totals.unionByName(warehouse.read_or_empty(table).drop("rmse")),
            "yearmonth",
        )
        batch.replace(
            table,
            monthly_totals.withColumn(
                "rmse", sqrt(try_divide("squared_error", "scored_rows"))
            ),
        )

    run_stream(
        read_parquet_stream(spark, inbox, tables.RATING).dropna(),
        warehouse,
        "model_error",
        write_batch,
        every,
    )
    return warehouse.read_or_empty(table).drop("squared_error")


def stream_request_recs(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str | None = None,
    every: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Append the user's top-k movies, excluding the one viewed, to RequestAnswer once per distinct page request."""
    warehouse = Warehouse(spark, target)
    inputs = Inputs(spark, source)
    table = tables.REQUEST_ANSWER
    requests = (
        read_parquet_stream(spark, inbox, tables.PAGE_REQUEST)
        .drop("requested_at")
        .dropna(subset=["user_id"])
    )
    (movie_size,) = measure_sizes(inputs.movie_vectors)

    def write_batch(batch: MicroBatch) -> None:
        batch.append(
            table,
            vectors.recommend_for_requests(
                batch.rows, inputs.user_vectors, inputs.movie_vectors, k, movie_size
            ),
        )

    run_stream(
        deduplicate_stream(requests), warehouse, "request_recs", write_batch, every
    )
    return warehouse.read_or_empty(table)


def stream_neighbour_recs(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str | None = None,
    every: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Upsert the unrated movies most similar to each user's favourites into NeighbourRecs, without retraining.

    Only users in the current micro-batch are recomputed. Users with no remaining candidates get an empty list.
    """
    warehouse = Warehouse(spark, target)
    table = tables.NEIGHBOUR_RECS
    neighbours = Neighbours.of(
        vectors.find_nearest_movies(Inputs(spark, source).movie_vectors, LIST_LENGTH)
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.upsert(tables.NEIGHBOUR_RATING, batch.rows)
        batch_users = materialize(batch.rows.select("user_id").distinct())
        user_ratings = materialize(
            lookup_join(
                warehouse.read(tables.NEIGHBOUR_RATING),
                batch_users,
                "user_id",
                "left_semi",
            )
        )
        user_recs = batch_users.join(
            recommend_from_favourites(user_ratings, neighbours, k), "user_id", "left"
        )
        batch.upsert(
            table,
            user_recs.withColumn(
                "recommendations", coalesce("recommendations", array())
            ),
        )

    run_stream(
        get_latest_ratings(read_parquet_stream(spark, inbox, tables.RATING)),
        warehouse,
        "neighbour_recs",
        write_batch,
        every,
    )
    exploded_recs = explode_recommendations(
        warehouse.read_or_empty(table), ["user_id"], "movie_id", "score", "because_id"
    )
    return exploded_recs.select("user_id", "pos", "movie_id", "score", "because_id")
