"""Popularity and mean ratings, overall, by month and by genre.

Ratings are pre-aggregated into *totals* per movie, or per movie and month, before any join or
ranking. Totals combine map-side, so a heavily rated movie costs one row per task. They are also
additive, so rollups and incremental updates never need to reread the ratings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_divide,
)

from reelrank.functions.calendar import utc_day, year_month
from reelrank.functions.genres import CHART_GENRES, parse_genre_names, match_genres
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import repartition_by_keys
from reelrank.operators.ranking import (
    order_by_score_desc,
    order_by_count_desc,
    collect_recommendations,
    add_global_row_number,
    top_k,
)
from reelrank.sources.scratch import materialize

# Number of entries per chart, and the rating count a movie must exceed to enter the overall chart.
CHART_LENGTH = 50
CHART_MIN_COUNT = 100

# 2^14 HyperLogLog registers estimate distinct users with a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14


def compute_movie_totals(ratings: DataFrame) -> DataFrame:
    """Return each movie's row ``count``, number of non-null ratings (``rated``) and rating sum (``total``).

    Rows with a null ``movie_id`` form a group whose count is 0.
    """
    return _totals(ratings, "movie_id")


def compute_monthly_totals(ratings: DataFrame) -> DataFrame:
    """Return totals per movie and ``yearmonth``. Rows without a timestamp are grouped under a null month."""
    return _totals(ratings, "movie_id", year_month("ts").alias("yearmonth"))


def sum_by_keys(totals: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in keys)
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Add the mean rating as ``avg``, which is null for groups with no ratings."""
    return totals.withColumn("avg", try_divide("total", "rated"))


def join_movie_titles(
    totals: DataFrame, movies: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the count, mean rating and title of the movies present in both tables."""
    return (
        with_mean(totals)
        .join(movies, "movie_id")
        .select("movie_id", "count", "avg", "title", *extra_cols)
    )


def build_overall_chart(
    totals: DataFrame, movies: DataFrame, min_count: int = CHART_MIN_COUNT
) -> DataFrame:
    """Rank all movies with more than ``min_count`` ratings by mean rating."""
    eligible = join_movie_titles(totals, movies).filter(
        (col("count") > min_count) & col("avg").isNotNull()
    )
    return add_global_row_number(
        eligible, order_by_score_desc("avg"), "pos", start=1
    ).select("pos", *eligible.columns)


def top_rated_per_chart_genre(
    totals: DataFrame,
    movies: DataFrame,
    genres: Sequence[str] = CHART_GENRES,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return a list of the ``k`` top-rated movies for each of ``genres``, matched as substrings."""
    genre_movies = _explode_genres(
        with_mean(totals).filter("rated > 0"), movies, match_genres("genres", genres)
    )
    return collect_recommendations(genre_movies, ["genre"], "movie_id", "avg", k=k)


def top_rated_per_genre(
    totals: DataFrame, movies: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the number of rated movies and a list of the ``k`` top-rated ones for each genre in the catalogue."""
    genre_movies = _explode_genres(
        with_mean(totals).filter(col("avg").isNotNull()), movies
    )
    ranked_lists = collect_recommendations(
        genre_movies, ["genre"], "movie_id", "avg", k=k
    )
    return (
        genre_movies.groupBy("genre")
        .agg(count("*").alias("movie_count"))
        .join(ranked_lists, "genre")
    )


def most_rated_per_genre(
    totals: DataFrame, movies: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` most-rated movies per genre."""
    ranked = top_k(_explode_genres(totals, movies), ["genre"], order_by_count_desc(), k)
    return ranked.select("genre", "pos", "movie_id", "title", "count")


def top_rated_per_month(monthly_totals: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return the ``k`` top-rated movies per month."""
    ranked = top_k(
        _compute_monthly_means(monthly_totals),
        ["yearmonth"],
        order_by_score_desc("avg"),
        k,
    )
    return ranked.select("yearmonth", "pos", "movie_id", "count", "avg")


def top_rated_per_month_and_genre(
    monthly_totals: DataFrame, movies: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` top-rated movies per month and genre."""
    ranked = top_k(
        _explode_genres(_compute_monthly_means(monthly_totals), movies),
        ["yearmonth", "genre"],
        order_by_score_desc("avg"),
        k,
    )
    return ranked.select("yearmonth", "genre", "pos", "movie_id", "count", "avg")


def most_rated_per_month_and_genre(
    monthly_totals: DataFrame, movies: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` most-rated movies per month and genre."""
    dated = monthly_totals.filter(col("yearmonth").isNotNull())
    ranked = top_k(
        _explode_genres(dated, movies), ["yearmonth", "genre"], order_by_count_desc(), k
    )
    return ranked.select("yearmonth", "genre", "pos", "movie_id", "count")


def count_daily_ratings_in_peak_year(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count for every day of its most-rated year. Ties go to the earliest year."""
    dated = ratings.filter(col("movie_id").isNotNull() & col("ts").isNotNull())
    daily_counts = repartition_by_keys(
        dated.groupBy("movie_id", utc_day("ts").alias("day")).count(), "movie_id"
    )
    yearly_counts = daily_counts.groupBy(
        "movie_id", trunc("day", "year").alias("new_year")
    ).agg(
        F.sum("count").alias("count"),
        map_from_entries(collect_list(struct("day", "count"))).alias("by_day"),
    )
    peak_years = top_k(
        yearly_counts, ["movie_id"], order_by_count_desc(tie="new_year"), 1
    )
    offsets = sequence(lit(0), datediff(add_months("new_year", 12), "new_year") - 1)
    day = date_add("new_year", col("offset"))
    return peak_years.withColumn("offset", explode(offsets)).select(
        "movie_id",
        day.alias("day"),
        coalesce(col("by_day")[day], lit(0)).alias("count"),
    )


def compute_rating_distribution(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and share of each rating value per genre, with overall figures under a null genre."""
    rating_counts = (
        ratings.filter(col("rating").isNotNull()).groupBy("movie_id", "rating").count()
    )
    genre_keys = array_append(coalesce("names", array()), lit(None).cast("string"))
    counts = materialize(
        lookup_join(
            rating_counts,
            parse_movie_genres(movies),
            "movie_id",
            "left",
            keys_from=ratings,
        )
        .withColumn("genre", explode(genre_keys))
        .groupBy("genre", "rating")
        .agg(F.sum("count").alias("count"))
    )
    # No genre name contains the separator, so it is a safe sentinel for the null genre in the join key.
    counts = counts.withColumn("group", coalesce("genre", lit("|")))
    with_totals = lookup_join(
        counts, counts.groupBy("group").agg(F.sum("count").alias("total")), "group"
    )
    return with_totals.select(
        "genre", "rating", "count", (col("count") / col("total")).alias("share")
    )


def estimate_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating counts and approximate distinct users per genre and month, with all-time figures under a null month.

    Only fixed-size HyperLogLog sketches are shuffled, and the all-time figures are merged from the monthly ones.
    """
    events = ratings.filter(col("user_id").isNotNull() & col("ts").isNotNull())
    events = events.select("user_id", "movie_id", year_month("ts").alias("month"))
    monthly_sketches = (
        lookup_join(events, parse_movie_genres(movies), "movie_id")
        .select("user_id", "month", explode("names").alias("genre"))
        .groupBy("genre", "month")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("users"),
        )
    )
    periods = monthly_sketches.withColumn(
        "yearmonth", explode(array("month", lit(None)))
    )
    return periods.groupBy("genre", "yearmonth").agg(
        F.sum("rows").alias("rating_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
    )


def parse_movie_genres(movies: DataFrame) -> DataFrame:
    """Return each ``movie_id`` with an array of its genre ``names``."""
    return movies.select("movie_id", parse_genre_names("genres").alias("names"))


def _totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        count("movie_id").alias("count"),
        count("rating").alias("rated"),
        F.sum("rating").alias("total"),
    )


def _compute_monthly_means(monthly_totals: DataFrame) -> DataFrame:
    rated = with_mean(monthly_totals).filter(
        "movie_id IS NOT NULL AND yearmonth IS NOT NULL AND rated > 0"
    )
    return rated.withColumn("count", col("rated"))


def _explode_genres(
    totals: DataFrame, movies: DataFrame, genre_names: Column | None = None
) -> DataFrame:
    """Join ``totals`` with the catalogue and explode each row into one row per ``genre``."""
    genre_names = parse_genre_names("genres") if genre_names is None else genre_names
    catalogue = movies.select("movie_id", "title", genre_names.alias("names"))
    return (
        totals.join(catalogue, "movie_id")
        .withColumn("genre", explode("names"))
        .drop("names")
    )
