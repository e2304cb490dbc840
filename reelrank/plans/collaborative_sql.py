"""DuckDB reference queries for the jobs in :mod:`reelrank.plans.collaborative` that need no training."""

from reelrank.plans.common_sql import USABLE_RATINGS, rank_column

CORATING_MOVIE_RECS = f"""
WITH cells AS (
    SELECT user_id, movie_id, avg(rating) AS value,
           sqrt(sum(pow(avg(rating), 2)) OVER (PARTITION BY movie_id)) AS length
    FROM {USABLE_RATINGS} GROUP BY user_id, movie_id QUALIFY length > 0
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users,
           sum(a.value * b.value / a.length / b.length) AS score
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
)
SELECT movie_id, {rank_column("movie_id", "score", "similar_id")}, similar_id, common_users, score
FROM pairs WHERE round(score, 9) > 0 QUALIFY pos <= 20
"""

RATING_MATRIX_AXES = f"""
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx,
       count(*) AS rating_count, count(DISTINCT partner) AS partner_count
FROM (
    SELECT 'user' AS kind, user_id AS id, movie_id AS partner FROM {USABLE_RATINGS}
    UNION ALL SELECT 'movie', movie_id, user_id FROM {USABLE_RATINGS}
) GROUP BY kind, id
"""
