"""Jobs that build the popularity and average-rating tables, and the charts derived from the same aggregates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit

from reelrank import tables
from reelrank.functions.calendar import in_year
from reelrank.functions.genres import CHART_GENRES
from reelrank.operators import statistics
from reelrank.operators.ranking import explode_recommendations
from reelrank.operators.statistics import (
    CHART_LENGTH,
    CHART_MIN_COUNT,
    compute_monthly_totals,
    compute_movie_totals,
)
from reelrank.sources.inputs import Inputs
from reelrank.sources.scratch import materialize
from reelrank.sources.warehouse import Warehouse, sort_columns
from reelrank.tables import Table

STATISTICS_TABLES = (
    tables.HOT_MOVIE,
    tables.HOT_MOVIE_MONTH,
    tables.TOP_MOVIE,
    tables.TOP_MOVIE_GENRES,
    tables.TOP_HOT_MOVIE,
)
PREVIEW_ROWS = 10


def statistics_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Rebuild all five statistics tables, or those named in ``only``, in a single pass over the ratings.

    Returns control totals for each table written: its row count and the sums of its counts and averages.
    """
    tables_by_name = {table.name: table for table in STATISTICS_TABLES}
    if unknown_names := set(only) - set(tables_by_name):
        raise ValueError(
            f"no such statistics: {', '.join(sorted(unknown_names))}; choose from {', '.join(tables_by_name)}"
        )
    inputs = Inputs(spark, source)
    monthly_totals_df = materialize(compute_monthly_totals(inputs.ratings))
    movie_totals_df = statistics.sum_by_keys(
        monthly_totals_df.drop("yearmonth"), "movie_id"
    )
    output_dfs = {
        tables.HOT_MOVIE: movie_totals_df,
        tables.HOT_MOVIE_MONTH: monthly_totals_df,
        tables.TOP_MOVIE: statistics.with_mean(movie_totals_df),
        tables.TOP_MOVIE_GENRES: statistics.top_rated_per_chart_genre(
            movie_totals_df, inputs.movies
        ),
        tables.TOP_HOT_MOVIE: statistics.join_movie_titles(
            movie_totals_df, inputs.movies
        ),
    }
    stored_dfs = Warehouse(spark, target).replace_all(
        {
            tables_by_name[name]: output_dfs[tables_by_name[name]]
            for name in only or tables_by_name
        }
    )
    return _compute_control_totals(stored_dfs)


def hot_movies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the rating count per movie to HotMovie and preview the most-rated movies."""
    return _store_and_preview(
        Warehouse(spark, target),
        tables.HOT_MOVIE,
        compute_movie_totals(Inputs(spark, source).ratings),
    )


def hot_movies_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the rating count per movie and month to HotMovieMonth and preview the latest most-rated movies."""
    monthly_totals_df = compute_monthly_totals(Inputs(spark, source).ratings)
    return _store_and_preview(
        Warehouse(spark, target), tables.HOT_MOVIE_MONTH, monthly_totals_df
    )


def top_movies(
    spark: SparkSession, source: str, target: str | None = None, min_ratings: int = 0
) -> DataFrame:
    """Write the average rating per movie to TopMovie, excluding movies with fewer than ``min_ratings`` ratings."""
    avg_ratings_df = statistics.with_mean(
        compute_movie_totals(Inputs(spark, source).ratings)
    )
    return Warehouse(spark, target).replace(
        tables.TOP_MOVIE, avg_ratings_df.filter(col("rated") >= min_ratings)
    )


def top_movies_by_genre(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    k: int = CHART_LENGTH,
    genres: Sequence[str] = CHART_GENRES,
) -> DataFrame:
    """Write the top-rated movies for each of ``genres`` (default: the site's chart genres) to TopMovieGenres."""
    inputs = Inputs(spark, source)
    top_rated_df = statistics.top_rated_per_chart_genre(
        compute_movie_totals(inputs.ratings), inputs.movies, genres, k
    )
    return explode_recommendations(
        Warehouse(spark, target).replace(tables.TOP_MOVIE_GENRES, top_rated_df),
        ["genre"],
        "movie_id",
        "avg",
    )


def top_hot_movies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the rating count, average rating and title of each rated catalogue movie to TopHotMovie."""
    inputs = Inputs(spark, source)
    totals_with_titles_df = statistics.join_movie_titles(
        compute_movie_totals(inputs.ratings), inputs.movies
    )
    return Warehouse(spark, target).replace(tables.TOP_HOT_MOVIE, totals_with_titles_df)


def top_hot_movies_min_count(
    spark: SparkSession, source: str, min_count: int = CHART_MIN_COUNT
) -> DataFrame:
    """Return the overall chart: all movies with enough ratings for a reliable average, highest rated first."""
    inputs = Inputs(spark, source)
    return statistics.build_overall_chart(
        compute_movie_totals(inputs.ratings), inputs.movies, min_count
    )


def hot_movies_by_genre(
    spark: SparkSession, source: str, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` most-rated movies for each genre in the catalogue."""
    inputs = Inputs(spark, source)
    return statistics.most_rated_per_genre(
        compute_movie_totals(inputs.ratings), inputs.movies, k
    )


def top_movies_by_genre_token(
    spark: SparkSession, source: str, k: int = CHART_LENGTH
) -> DataFrame:
    """Return an array of the ``k`` top-rated movies for each catalogue genre, matching on the full genre name."""
    inputs = Inputs(spark, source)
    return statistics.top_rated_per_genre(
        compute_movie_totals(inputs.ratings), inputs.movies, k
    )


def top_movies_by_month(
    spark: SparkSession, source: str, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` top-rated movies per month, based only on that month's ratings."""
    return statistics.top_rated_per_month(
        compute_monthly_totals(Inputs(spark, source).ratings), k
    )


def hot_movies_by_month_genre(
    spark: SparkSession, source: str, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` most-rated movies per month and genre."""
    inputs = Inputs(spark, source)
    return statistics.most_rated_per_month_and_genre(
        compute_monthly_totals(inputs.ratings), inputs.movies, k
    )


def top_movies_by_month_genre(
    spark: SparkSession, source: str, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` top-rated movies per month and genre."""
    inputs = Inputs(spark, source)
    return statistics.top_rated_per_month_and_genre(
        compute_monthly_totals(inputs.ratings), inputs.movies, k
    )


def movie_daily_heat(
    spark: SparkSession, source: str, year: int | None = None
) -> DataFrame:
    """Return each movie's daily rating counts in ``year`` (default: its peak year) for a calendar heat map."""
    ratings_df = Inputs(spark, source).ratings
    if year is not None:
        ratings_df = ratings_df.filter(in_year("ts", year))
    return statistics.count_daily_ratings_in_peak_year(ratings_df)


def rating_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the histogram of rating values, overall and per genre."""
    inputs = Inputs(spark, source)
    return statistics.compute_rating_distribution(inputs.ratings, inputs.movies)


def approx_genre_audience(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate number of distinct users who rated each genre, per month and overall."""
    inputs = Inputs(spark, source)
    return statistics.estimate_genre_audience(inputs.ratings, inputs.movies)


def _store_and_preview(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    stored_df = warehouse.replace(table, rows)
    stored_df.orderBy(*sort_columns(table.layouts[0])).limit(PREVIEW_ROWS).show()
    return stored_df


def _compute_control_totals(stored_dfs: dict[Table, DataFrame]) -> DataFrame:
    def summarize_table(table: Table, rows: DataFrame) -> DataFrame:
        if "recommendations" in table.columns:
            rows = rows.select(
                aggregate(
                    "recommendations.rating", lit(0.0), lambda acc, x: acc + x
                ).alias("avg")
            )
        return rows.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum("count") if "count" in rows.columns else lit(None))
            .cast("bigint")
            .alias("count_sum"),
            (F.sum("avg") if "avg" in rows.columns else lit(None))
            .cast("double")
            .alias("avg_sum"),
        )

    return reduce(
        DataFrame.union,
        (summarize_table(table, df) for table, df in stored_dfs.items()),
    )
