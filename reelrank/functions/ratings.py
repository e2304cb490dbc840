"""Business rules for ratings and reviews, shared by several jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when

MIN_RATING = 0.5
MAX_RATING = 5.0
MIN_LIKED_RATING = 4.0


def is_valid_rating() -> Column:
    """Check that the user id, movie id and rating are all non-null, as required for training."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").isNotNull()
    )


def is_half_star(rating_col: str) -> Column:
    """Check that the rating is one of the ten values the site allows: 0.5 to 5.0 in steps of 0.5."""
    return col(rating_col).isin([half_stars / 2 for half_stars in range(1, 11)])


def latest_rating() -> Column:
    """Aggregate to the latest ``(ts, rating)``. Null timestamps sort oldest, and ties go to the highest rating."""
    return F.max(struct("ts", "rating"))


def in_training_fold(*id_cols: str) -> Column:
    """Check that the sum of the ids ends in 0 to 6, which gives a deterministic 70/30 train/test split.

    Only the last digits are summed, because summing the full ids could overflow.
    """
    return sum(pmod(col_name, lit(10)) for col_name in id_cols) % 10 < 7


def sentiment_label(stars_col: str) -> Column:
    """Return 1 for a positive review (4 or 5 stars), 0 for a negative one (1 or 2 stars), and null otherwise."""
    return when(col(stars_col).isin(4, 5), 1).when(col(stars_col).isin(1, 2), 0)
