"""DuckDB SQL equivalents of the jobs in :mod:`reelrank.plans.statistics`."""

from reelrank.functions.genres import CHART_GENRES
from reelrank.plans.common_sql import GENRES, EVENT_TIME, YEARMONTH, rank_column

HOT_MOVIES = "SELECT movie_id, count(movie_id) AS count FROM ratings GROUP BY ALL"

HOT_MOVIES_MONTH = f"SELECT movie_id, count(movie_id) AS count, {YEARMONTH} AS yearmonth FROM ratings GROUP BY ALL"

TOP_MOVIES = "SELECT movie_id, avg(rating) AS avg FROM ratings GROUP BY ALL"

TOP_HOT_MOVIES = """
SELECT movie_id, count(*) AS count, avg(rating) AS avg, title FROM ratings JOIN movies USING (movie_id) GROUP BY ALL
"""

TOP_MOVIES_BY_GENRE = f"""
SELECT genre, {rank_column("genre", "avg")}, movie_id, avg
FROM ({TOP_MOVIES}) JOIN movies USING (movie_id)
JOIN (VALUES {", ".join(f"($${name}$$)" for name in CHART_GENRES)}) chart(genre)
  ON contains(lower(genres), lower(genre))
WHERE avg IS NOT NULL QUALIFY pos <= 50
"""

STATISTICS_REFRESH = f"""
SELECT 'HotMovie' AS table_name, count(*) AS row_count, sum(count)::BIGINT AS count_sum, NULL::DOUBLE AS avg_sum
FROM ({HOT_MOVIES})
UNION ALL SELECT 'HotMovieMonth', count(*), sum(count)::BIGINT, NULL FROM ({HOT_MOVIES_MONTH})
UNION ALL SELECT 'TopMovie', count(*), NULL, sum(avg) FROM ({TOP_MOVIES})
UNION ALL SELECT 'TopMovieGenres', count(DISTINCT genre), NULL, sum(avg) FROM ({TOP_MOVIES_BY_GENRE})
UNION ALL SELECT 'TopHotMovie', count(*), sum(count)::BIGINT, sum(avg) FROM ({TOP_HOT_MOVIES})
"""

TOP_HOT_MOVIES_MIN_COUNT = f"""
SELECT row_number() OVER (ORDER BY round(avg, 9) DESC, movie_id) AS pos, *
FROM ({TOP_HOT_MOVIES}) WHERE count > 100 AND avg IS NOT NULL
"""

HOT_MOVIES_BY_GENRE = f"""
SELECT genre, {rank_column("genre", "count")}, movie_id, title, count
FROM ({TOP_HOT_MOVIES}) JOIN {GENRES} USING (movie_id) QUALIFY pos <= 50
"""

TOP_MOVIES_BY_GENRE_TOKEN = f"""
SELECT genre, count(*) AS movie_count,
       list({{movie_id: movie_id, rating: avg}} ORDER BY round(avg, 9) DESC, movie_id)[:50] AS recommendations
FROM ({TOP_MOVIES}) JOIN {GENRES} USING (movie_id) WHERE avg IS NOT NULL GROUP BY genre
"""

_MONTHLY_MEANS = f"""(
    SELECT {YEARMONTH} AS yearmonth, movie_id, count(*) AS count, avg(rating) AS avg
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)"""

TOP_MOVIES_BY_MONTH = f"""
SELECT yearmonth, {rank_column("yearmonth", "avg")}, movie_id, count, avg FROM {_MONTHLY_MEANS} QUALIFY pos <= 50
"""

TOP_MOVIES_BY_MONTH_GENRE = f"""
SELECT yearmonth, genre, {rank_column("yearmonth, genre", "avg")}, movie_id, count, avg
FROM {_MONTHLY_MEANS} JOIN {GENRES} USING (movie_id) QUALIFY pos <= 50
"""

HOT_MOVIES_BY_MONTH_GENRE = f"""
SELECT yearmonth, genre, {rank_column("yearmonth, genre", "count")}, movie_id, count
FROM ({HOT_MOVIES_MONTH}) JOIN {GENRES} USING (movie_id) WHERE yearmonth IS NOT NULL QUALIFY pos <= 50
"""

MOVIE_DAILY_HEAT = f"""
WITH daily AS (
    SELECT movie_id, {EVENT_TIME}::DATE AS day, count(*) AS count
    FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), busiest AS (
    SELECT movie_id, first(year ORDER BY total DESC, year) AS year
    FROM (SELECT movie_id, year(day) AS year, sum(count) AS total FROM daily GROUP BY ALL) GROUP BY movie_id
), calendar AS (
    SELECT movie_id,
           unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM busiest
)
SELECT movie_id, day, coalesce(count, 0) AS count FROM calendar LEFT JOIN daily USING (movie_id, day)
"""

RATING_DISTRIBUTION = f"""
SELECT genre, rating, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share
FROM (SELECT genre, rating FROM ratings JOIN {GENRES} USING (movie_id) UNION ALL SELECT NULL, rating FROM ratings)
WHERE rating IS NOT NULL GROUP BY genre, rating
"""

EXACT_GENRE_AUDIENCE = f"""
SELECT genre, {YEARMONTH} AS yearmonth, count(*) AS rating_count, count(DISTINCT user_id) AS users
FROM ratings JOIN {GENRES} USING (movie_id) WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY GROUPING SETS ((genre, yearmonth), (genre))
"""
