"""Explicit-feedback alternating least squares with regularisation weighted by rating counts (Zhou et al., 2008).

Ratings are partitioned into blocks, once by user and once by movie. Each half-step is one cogroup:
a block receives the opposite side's factor vectors, solves for its own, and routes each result to
the opposite blocks that need it. A skewed id with too many ratings for one task is split across
several blocks, whose partial normal equations are summed. No vectors are collected or broadcast.

With many blocks, this would shuffle nearly one vector per rating. Large models therefore write their
vectors to a side table once per half-step, and each block looks up the vectors it needs.

MLlib's ALS solves the same problem, but it supports only 32-bit ids, cannot warm-start from
existing vectors, and keeps all ratings for a movie in one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.functions.scores import l2_norm
from reelrank.operators.joins import lookup_join
from reelrank.operators.matrix import DEFAULT_SEED
from reelrank.operators.side_tables import SideTables
from reelrank.operators.vectors import get_vector_dimension
from reelrank.sources.scratch import checkpoint, release_checkpoint

# Hyperparameters of the model that generates the stored recommendation lists.
DEFAULT_RANK = 200
DEFAULT_ITERATIONS = 5
DEFAULT_REGULARISATION = 0.1
# Factors are trained in single precision.
FACTOR_BYTES = 4
# Iterations between reliable checkpoints. The shuffled ratings are reused within each interval.
CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables, each with an id column, a ``count`` of training rows and ``features``."""

    users: DataFrame
    movies: DataFrame


def compute_training_loss(
    factors: DataFrame, sum_squared_ratings: float, regularisation: float
) -> tuple[float, float]:
    """Return the sum of squared errors and the regularised loss, using the most recently solved ``factors``.

    The regularised loss includes both the user and movie penalties. At an id's optimum, its squared errors
    plus its own penalty equal the sum of its squared ratings minus its ``fit``.
    """
    weighted_squared_norm = col("count") * F.pow(l2_norm("features"), 2)
    fit, own_penalty, opposite_penalty = factors.agg(
        F.sum("fit"), F.sum(weighted_squared_norm), F.sum("partner_squares")
    ).first()
    return (
        max(0.0, sum_squared_ratings - fit - regularisation * own_penalty),
        sum_squared_ratings - fit + regularisation * opposite_penalty,
    )


def filter_ratings_with_vectors(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep only ratings for movies that have a factor vector."""
    return lookup_join(ratings, movies.select("movie_id"), "movie_id", "left_semi")


def vector_bytes(vectors: DataFrame) -> int:
    """Return the size in bytes of one double-precision vector in ``vectors``."""
    return 8 * get_vector_dimension(vectors)


def _to_factor_table(factors: DataFrame, id_column: str) -> DataFrame:
    return factors.select(col("id").alias(id_column), "count", "features")
