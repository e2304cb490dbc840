"""Build the rating matrix, its user and movie index, and the train/test split from valid ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from reelrank.functions.ratings import MIN_LIKED_RATING, is_valid_rating
from reelrank.limits import MAX_ROWS_PER_KEY
from reelrank.operators.partitioning import repartition_by_keys
from reelrank.operators.ranking import add_global_row_number
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize

DEFAULT_SEED = 42
TRAINING_FRACTION = 0.7


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row per ``(user_id, movie_id)`` with the ``count`` and ``mean`` of its valid ratings."""
    by_pair = ratings.filter(is_valid_rating()).groupBy("user_id", "movie_id")
    return by_pair.agg(count("*").alias("count"), avg("rating").alias("mean"))


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs that were ever rated at least ``MIN_LIKED_RATING``."""
    return (
        ratings.filter(is_valid_rating() & (col("rating") >= MIN_LIKED_RATING))
        .select("user_id", "movie_id")
        .distinct()
    )


def build_matrix_index(ratings: DataFrame) -> DataFrame:
    """Index users and movies from 0 in id order per ``kind``, with counts of ratings and distinct counterparts."""
    matrix = materialize(build_rating_matrix(ratings).drop("mean"))

    def index_axis(kind: str) -> DataFrame:
        counts = matrix.groupBy(col(f"{kind}_id").alias("id")).agg(
            F.sum("count").alias("rating_count"), count("*").alias("partner_count")
        )
        indexed = add_global_row_number(counts, ["id"], "idx")
        return indexed.select(
            lit(kind).alias("kind"), "id", "idx", "rating_count", "partner_count"
        )

    users, movies = run_concurrently(
        ratings.sparkSession, lambda: index_axis("user"), lambda: index_axis("movie")
    )
    return users.union(movies)


def random_split(
    ratings: DataFrame,
    seed: int = DEFAULT_SEED,
    training_fraction: float = TRAINING_FRACTION,
) -> DataFrame:
    """Return the valid ratings, each flagged ``is_training`` independently with probability ``training_fraction``.

    The flag comes from a hash of the row and its index among its duplicates. Unlike a random generator, this
    does not depend on files, partitions or retries. Unlike a hash of the row alone, it assigns duplicates independently.
    """
    columns = ratings.columns
    limit = MAX_ROWS_PER_KEY.of(ratings.sparkSession)
    duplicate_counts = materialize(
        ratings.filter(is_valid_rating())
        .groupBy(*columns)
        .agg(count("*").alias("copies"))
    )
    chunks = duplicate_counts.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(limit)))
    )
    # Repartition the chunks of heavily duplicated rows before exploding them to avoid skew.
    chunks = chunks.filter(col("copies") <= limit).union(
        repartition_by_keys(chunks.filter(col("copies") > limit), *columns, "first")
    )
    exploded = chunks.withColumn(
        "copy", explode(sequence("first", least("copies", col("first") + limit - 1)))
    )
    uniform_hash = shiftrightunsigned(
        xxhash64(lit(seed), "copy", *columns), 11
    ) / float(1 << 53)
    return exploded.select(
        *columns, (uniform_hash < training_fraction).alias("is_training")
    )
