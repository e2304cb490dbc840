"""DuckDB reference queries for :mod:`reelrank.plans.merging`, assuming an empty target warehouse."""

from reelrank.plans.common_sql import (
    DELIVERED_MOVIES,
    IS_USABLE,
    NEWEST_FIRST,
    RATING_RECORDS,
    YEARMONTH,
)

_ALL_RATINGS = f"""(
    SELECT user_id, movie_id, rating, ts, false AS delivered FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, true FROM {RATING_RECORDS}
)"""

MOVIES_UPSERT = f"""
SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
                 ELSE 'kept' END AS outcome
FROM {DELIVERED_MOVIES} d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN {DELIVERED_MOVIES} USING (movie_id)
"""

RATINGS_UPSERT = f"""
SELECT user_id, movie_id, rating, ts,
       CASE WHEN bool_and(delivered) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN delivered THEN 'updated' ELSE 'kept' END AS outcome
FROM {_ALL_RATINGS} WHERE {IS_USABLE}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY {NEWEST_FIRST}, delivered) = 1
"""

TOP_HOT_MOVIES_INCREMENTAL = f"""
SELECT movie_id, count(*) AS count, avg(rating) AS avg, title, count(*) FILTER (delivered) AS added
FROM {_ALL_RATINGS} JOIN movies USING (movie_id) GROUP BY ALL
"""

HOT_MOVIES_MONTH_BACKFILL = f"""
SELECT movie_id, {YEARMONTH} AS yearmonth, count(*) AS count,
       bool_or(bool_or(delivered)) OVER (PARTITION BY yearmonth) AS touched
FROM {_ALL_RATINGS} WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY movie_id, yearmonth
"""
