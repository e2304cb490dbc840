"""Detect the changes an incoming batch makes to the catalogue, ratings, tags and statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, max_by, struct, transform, when

from reelrank.functions.ratings import is_valid_rating, latest_rating
from reelrank.functions.scores import quantize_score


def get_latest_movies(records: DataFrame) -> DataFrame:
    """Return the latest record for each movie id, by ``line_id``."""
    by_id = records.filter(col("movie_id").isNotNull()).groupBy("movie_id")
    return by_id.agg(max_by(struct("title", "genres"), "line_id").alias("last")).select(
        "movie_id", "last.*"
    )


def detect_movie_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming movies that are new or changed, with an ``outcome`` of inserted or updated."""
    before = existing.select("movie_id", struct("title", "genres").alias("before"))
    joined = incoming.join(before, "movie_id", "left")
    return _add_change_outcome(
        joined.filter(~struct("title", "genres").eqNullSafe(col("before")))
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating and ``times_rated`` for each user and movie. Supports streaming input."""
    by_pair = ratings.filter(is_valid_rating()).groupBy("user_id", "movie_id")
    latest = by_pair.agg(
        latest_rating().alias("newest"), count("*").alias("times_rated")
    )
    return latest.select(
        "user_id", "movie_id", "newest.rating", "newest.ts", "times_rated"
    )


def detect_rating_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming latest ratings that are new or supersede existing ones, ignoring late and replayed rows."""
    before = existing.select(
        "user_id", "movie_id", struct("ts", "rating").alias("before")
    )
    joined = incoming.join(before, ["user_id", "movie_id"], "left")
    return _add_change_outcome(
        joined.filter(isnull("before") | (struct("ts", "rating") > col("before")))
    )


def find_new_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing``, using null-safe equality.

    The existing rows are first filtered with a semi join, which needs no shuffle if the incoming batch is small.
    """
    join_conditions = [
        existing[name].eqNullSafe(incoming[name]) for name in existing.columns
    ]
    return incoming.subtract(
        existing.join(incoming, join_conditions, "left_semi").distinct()
    )


def detect_changed_statistics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new or changed rows of a statistics table. Means are compared to nine decimal places."""
    quantized_cols = {
        "avg": quantize_score("avg"),
        "recommendations": transform(
            "recommendations",
            lambda e: e.withField("rating", quantize_score(e["rating"])),
        ),
    }
    quantized_cols = {
        name: expr for name, expr in quantized_cols.items() if name in after.columns
    }
    return after.withColumns(quantized_cols).subtract(
        before.withColumns(quantized_cols)
    )


def _add_change_outcome(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "outcome", when(isnull("before"), "inserted").otherwise("updated")
    ).drop("before")
