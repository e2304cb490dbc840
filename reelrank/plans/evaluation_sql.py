"""DuckDB reference queries for the jobs in :mod:`reelrank.plans.evaluation` that need no training or randomness."""

from reelrank.plans.common_sql import USABLE_RATINGS, rank_column
from reelrank.plans.scoring_sql import VECTOR_USER_RECS

_FOLD = "((user_id::HUGEINT + movie_id) % 10 + 10) % 10"
_SPLIT_CTES = f"training AS (FROM {USABLE_RATINGS} WHERE {_FOLD} < 7), test AS (FROM {USABLE_RATINGS} WHERE {_FOLD} >= 7)"

VECTOR_RMSE = f"""
SELECT count(*) AS rating_count, count(miss) AS scored_rows, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT rating - list_dot_product(u.features, m.features) AS miss
    FROM {USABLE_RATINGS} LEFT JOIN user_vectors u USING (user_id) LEFT JOIN movie_vectors m USING (movie_id)
)
"""

BASELINE_RMSE = f"""
WITH {_SPLIT_CTES}, scored AS (
    SELECT *, (SELECT avg(rating) FROM training) AS global_mean FROM test
    JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM training GROUP BY ALL) USING (movie_id)
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM training GROUP BY ALL) USING (user_id)
)
SELECT 'global_mean' AS predictor, count(*) AS scored_rows, sqrt(avg(pow(rating - global_mean, 2))) AS rmse FROM scored
UNION ALL SELECT 'movie_mean', count(*), sqrt(avg(pow(rating - movie_mean, 2))) FROM scored
UNION ALL SELECT 'user_mean', count(*), sqrt(avg(pow(rating - user_mean, 2))) FROM scored
"""

HOT_LIST_RANKING_METRICS = f"""
WITH {_SPLIT_CTES}, liked AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4), lists AS (
    SELECT user_id, movie_id, {rank_column("user_id", "count")}
    FROM (SELECT DISTINCT user_id FROM liked) CROSS JOIN (SELECT movie_id, count(*) AS count FROM training GROUP BY ALL)
    ANTI JOIN training USING (user_id, movie_id) QUALIFY pos <= 20
)
SELECT user_id, count(*) AS favourites, count(pos)::INT AS hits, count(pos) / 20 AS precision_at_20,
       count(pos) / count(*) AS recall_at_20, min(pos) AS first_hit
FROM liked LEFT JOIN lists USING (user_id, movie_id) GROUP BY user_id
"""

RECS_EXPOSURE = f"""
SELECT movie_id, count(pos) AS list_count, min(pos) AS best_pos,
       (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS rating_count
FROM movies m LEFT JOIN ({VECTOR_USER_RECS}) USING (movie_id) GROUP BY movie_id
"""
