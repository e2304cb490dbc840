"""DuckDB reference queries for :mod:`reelrank.plans.pages`."""

from reelrank.plans.common_sql import (
    GENRES,
    NEWEST_FIRST,
    TAG_COUNTS,
    USABLE_RATINGS,
    rank_column,
)
from reelrank.plans.scoring_sql import PREDICTIONS

MOVIE_PAGES = rf"""
SELECT movie_id, title, try_cast(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1) AS INT) AS release_year,
       coalesce(count, 0) AS count, avg, median, coalesce(top_tags, []) AS top_tags,
       coalesce(review_count, 0) AS review_count
FROM movies
LEFT JOIN (
    SELECT movie_id, count(*) AS count, avg(rating) AS avg, median(rating) AS median FROM ratings GROUP BY ALL
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, list(term ORDER BY tf DESC, term)[:5] AS top_tags FROM {TAG_COUNTS} GROUP BY ALL
) USING (movie_id)
LEFT JOIN (SELECT movie_id, count(DISTINCT review_id) AS review_count FROM reviews GROUP BY ALL) USING (movie_id)
"""

USER_HISTORY_LOOKUP = """
SELECT user_id, kind, movie_id, title, rating, tag, ts
FROM (SELECT *, 'rating' AS kind FROM ratings UNION ALL BY NAME SELECT *, 'tag' AS kind FROM movie_tags)
LEFT JOIN movies USING (movie_id) WHERE user_id IN (SELECT user_id FROM page_requests)
"""

USER_GENRE_PROFILES = f"""
WITH newest AS (
    SELECT user_id, movie_id, first(rating ORDER BY {NEWEST_FIRST}) AS rating
    FROM {USABLE_RATINGS} SEMI JOIN movies USING (movie_id) GROUP BY ALL
), by_genre AS (
    SELECT user_id, genre, count(*) AS movie_count, avg(rating) AS avg
    FROM newest JOIN {GENRES} USING (movie_id) GROUP BY ALL
)
SELECT user_id, genre, {rank_column("user_id", "movie_count", "genre")}, movie_count, avg, user_avg
FROM by_genre JOIN (SELECT user_id, avg(rating) AS user_avg FROM newest GROUP BY ALL) USING (user_id)
"""

USER_RECS_WITH_FALLBACK = f"""
WITH personal AS (
    SELECT user_id, movie_id, 'model' AS origin, score
    FROM {PREDICTIONS} SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
    WHERE round(score, 9) > 0
), remaining AS (
    SELECT user_id FROM ratings WHERE user_id IS NOT NULL UNION SELECT user_id FROM user_vectors
    EXCEPT SELECT user_id FROM personal
), popular AS (
    SELECT user_id, movie_id, 'popular', score
    FROM remaining CROSS JOIN (SELECT movie_id, count(*)::DOUBLE AS score FROM ratings GROUP BY ALL)
    ANTI JOIN ratings USING (user_id, movie_id)
)
SELECT user_id, {rank_column("user_id", "score")}, movie_id, title, origin, score
FROM (FROM personal UNION ALL FROM popular) JOIN movies USING (movie_id) QUALIFY pos <= 20
"""
