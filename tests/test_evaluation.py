"""Tests for predictions, ranking metrics and recommender comparison against plain Python references."""

import math

import numpy as np
import pytest

from reelrank.operators import vectors
from tests.comparison import assert_same_rows, collect_sorted_rows


def expected_ranking_metrics(
    recs_by_user: dict[int, list[int]], relevant_by_user: dict[int, set[int]], k: int
) -> tuple:
    def dcg(ranks) -> float:
        return sum(1 / math.log2(rank + 1) for rank in ranks)

    metrics = []
    for user, relevant in relevant_by_user.items():
        hits = [
            rank
            for rank, movie in enumerate(recs_by_user.get(user, []), 1)
            if movie in relevant
        ]
        ideal_ranks = range(1, min(k, len(relevant)) + 1)
        metrics.append(
            (
                bool(hits),
                len(hits) / k,
                len(hits) / len(relevant),
                dcg(hits) / dcg(ideal_ranks),
            )
        )
    return (
        len(relevant_by_user),
        *np.mean(metrics, axis=0).tolist(),
        len(set().union(*recs_by_user.values())),
    )


@pytest.mark.parametrize(
    "length", [1, vectors.MAX_COMPILED_LENGTH, vectors.MAX_COMPILED_LENGTH + 1]
)
def test_predictions_are_dot_products_or_null(spark, length):
    user_vector, movie_vector = np.random.default_rng(2).normal(size=(2, length))
    users_df = spark.createDataFrame(
        [(1, user_vector.tolist())], "user_id long, features array<double>"
    )
    movies_df = spark.createDataFrame(
        [(7, movie_vector.tolist())], "movie_id long, features array<double>"
    )
    pairs_df = spark.createDataFrame(
        [(1, 7), (1, 8), (2, 7), (None, None)], "user_id long, movie_id long"
    )
    expected = [
        (1, 7, True, float(user_vector @ movie_vector)),
        (1, 8, True, None),
        (2, 7, False, None),
        (None, None, False, None),
    ]
    assert_same_rows(
        collect_sorted_rows(vectors.predict(pairs_df, users_df, movies_df)), expected
    )
