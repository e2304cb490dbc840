"""Brute-force DuckDB reference queries for the exact results of :mod:`reelrank.plans.scoring`."""

from reelrank.plans.common_sql import NEWEST_FIRST, USABLE_RATINGS, rank_column

PREDICTIONS = """(
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score FROM user_vectors u, movie_vectors m
)"""

VECTOR_COSINES = """(
    WITH directed AS (SELECT * FROM movie_vectors WHERE list_dot_product(features, features) > 0)
    SELECT a.movie_id, b.movie_id AS similar_id, list_cosine_similarity(a.features, b.features) AS score
    FROM directed a JOIN directed b ON a.movie_id <> b.movie_id
)"""

PREDICT_PAIRS = """
SELECT DISTINCT request_id, user_id, movie_id,
       CASE WHEN u.features IS NULL THEN 'no_user' WHEN m.features IS NULL THEN 'no_movie' ELSE 'ok' END AS status,
       list_dot_product(u.features, m.features) AS score
FROM page_requests LEFT JOIN user_vectors u USING (user_id) LEFT JOIN movie_vectors m USING (movie_id)
"""

VECTOR_USER_RECS = f"""
SELECT user_id, {rank_column("user_id", "score")}, movie_id, score
FROM {PREDICTIONS} WHERE round(score, 9) > 0 QUALIFY pos <= 20
"""

VECTOR_USER_RECS_UNSEEN = f"""
SELECT user_id, {rank_column("user_id", "score")}, movie_id, score
FROM {PREDICTIONS} ANTI JOIN ratings USING (user_id, movie_id) WHERE round(score, 9) > 0 QUALIFY pos <= 20
"""

VECTOR_MOVIE_RECS = f"""
SELECT movie_id, {rank_column("movie_id", "score", "similar_id")}, similar_id, score
FROM {VECTOR_COSINES} WHERE round(score, 9) > 0.2
"""

VECTOR_MOVIE_RECS_TOPK = f"SELECT * FROM ({VECTOR_MOVIE_RECS}) WHERE pos <= 20"

NEAR_FAVOURITES = f"""
WITH latest AS (
    FROM {USABLE_RATINGS} QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY {NEWEST_FIRST}) = 1
), candidates AS (
    SELECT user_id, similar_id AS movie_id, sum(score) AS score,
           first(latest.movie_id ORDER BY round(score, 9) DESC, latest.movie_id) AS because_id
    FROM latest JOIN ({VECTOR_MOVIE_RECS_TOPK}) USING (movie_id) WHERE rating >= 4 GROUP BY user_id, similar_id
)
SELECT user_id, {rank_column("user_id", "score")}, movie_id, score, because_id
FROM candidates ANTI JOIN latest USING (user_id, movie_id) QUALIFY pos <= 20
"""
