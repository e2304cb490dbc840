"""DuckDB reference queries for the data quality checks in :mod:`reelrank.plans.loading`."""

from reelrank.plans.common_sql import (
    MOVIE_RECORDS,
    RATING_RECORDS,
    TAG_RECORDS,
    USABLE_RATINGS,
)

CSV_QUARANTINE = f"""
SELECT * FROM (
    SELECT 'movies' AS kind, line_id, file_name, line_no, line,
           CASE WHEN len(f) <> 3 THEN 'field_count' WHEN movie_id IS NULL THEN 'bad_id' END AS reason
    FROM {MOVIE_RECORDS}
    UNION ALL
    SELECT 'ratings', line_id, file_name, line_no, line,
           CASE WHEN len(f) <> 4 THEN 'field_count' WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                WHEN rating IS NULL OR rating < 0.5 OR rating > 5 THEN 'bad_rating' WHEN ts IS NULL THEN 'bad_ts' END
    FROM {RATING_RECORDS}
    UNION ALL
    SELECT 'tags', line_id, file_name, line_no, line,
           CASE WHEN len(f) <> 4 THEN 'field_count' WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                WHEN ts IS NULL THEN 'bad_ts' END
    FROM {TAG_RECORDS}
) WHERE reason IS NOT NULL
"""

RATINGS_VALIDATE = f"""
SELECT 'total' AS check_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating < 0.5 OR rating > 5 OR rating % 0.5 <> 0
UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) FROM ratings
UNION ALL SELECT 'usable', count(*) FROM {USABLE_RATINGS}
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM {USABLE_RATINGS}
"""
