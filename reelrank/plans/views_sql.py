"""DuckDB SQL equivalent of the report in :mod:`reelrank.plans.views`, without the pre-aggregation."""

from reelrank.plans.common_sql import GENRES, EVENT_TIME

SQL_GENRE_YEAR_REPORT = f"""
SELECT genre, year({EVENT_TIME})::INT AS year, count(*) FILTER (is_rating) AS rating_count,
       count(DISTINCT user_id) FILTER (is_rating) AS user_count,
       count(DISTINCT movie_id) FILTER (is_rating) AS movie_count,
       avg(rating) AS avg, count(*) FILTER (NOT is_rating) AS tag_count
FROM (SELECT *, true AS is_rating FROM ratings UNION ALL BY NAME SELECT *, false AS is_rating FROM movie_tags)
JOIN {GENRES} USING (movie_id) WHERE ts IS NOT NULL GROUP BY ALL
"""
