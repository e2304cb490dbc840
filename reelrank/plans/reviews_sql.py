"""DuckDB reference queries for the jobs in :mod:`reelrank.plans.reviews` that need no word segmentation."""

from reelrank.plans.common_sql import WHITESPACE_CHARS

_TERM_CTES = r"""once AS (
    SELECT DISTINCT *, CASE WHEN stars IN (4, 5) THEN 1 WHEN stars IN (1, 2) THEN 0 END AS label
    FROM reviews WHERE body IS NOT NULL
), terms AS (
    SELECT review_id, unnest(
        CASE WHEN regexp_matches(run, '^[A-Za-z0-9]') OR length(run) = 1 THEN [lower(run)]
             ELSE list_transform(range(1, length(run)), lambda i: run[i:i + 1]) END
    ) AS term
    FROM (SELECT review_id, unnest(regexp_extract_all(body, '[A-Za-z0-9]+|[\x{4e00}-\x{9fff}]+')) AS run FROM once)
)"""


def _sentiment_query(train_predicate: str) -> str:
    return f"""
WITH {_TERM_CTES}, marked AS (SELECT *, label IS NOT NULL AND {train_predicate} AS is_train FROM once), counts AS (
    SELECT term, count(*) FILTER (label = 1) AS praise, count(*) FILTER (label = 0) AS blame
    FROM terms JOIN marked USING (review_id) WHERE is_train GROUP BY term
), weights AS (
    SELECT term, ln((praise + 1) / (sum(praise) OVER () + count(*) OVER ()))
               - ln((blame + 1) / (sum(blame) OVER () + count(*) OVER ())) AS weight
    FROM counts
), odds AS (
    SELECT marked.*, coalesce(evidence, 0) + (
        SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1)) FROM marked WHERE is_train
    ) AS log_odds
    FROM marked
    LEFT JOIN (
        SELECT review_id, sum(weight) AS evidence FROM terms JOIN weights USING (term) GROUP BY ALL
    ) USING (review_id)
)
SELECT *, 1 / (1 + exp(-log_odds)) AS sentiment FROM odds
"""


LOAD_REVIEWS = rf"""
SELECT review_id, movie_id, user_id, stars, posted_at, tidy AS body, count(*) AS copies
FROM (SELECT *, trim(regexp_replace(body, '[{WHITESPACE_CHARS}\x{{3000}}]+', ' ', 'g'), ' ') AS tidy FROM reviews)
WHERE movie_id IS NOT NULL AND tidy <> '' GROUP BY ALL
"""

REVIEW_TERM_FREQUENCIES = f"""
WITH {_TERM_CTES}
SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS review_count,
       count(DISTINCT review_id) FILTER (label = 1) AS positive_reviews,
       count(DISTINCT review_id) FILTER (label = 0) AS negative_reviews
FROM terms JOIN once USING (review_id) GROUP BY term
"""

REVIEW_SENTIMENT = f"""
SELECT review_id, movie_id, label, is_train, sentiment FROM ({_sentiment_query("(review_id % 10 + 10) % 10 < 7")})
"""

MOVIE_SENTIMENT = f"""
SELECT movie_id, count(*) AS review_count, round(avg(sentiment), 6) AS mean_sentiment, avg(stars) AS mean_stars
FROM ({_sentiment_query("true")}) WHERE movie_id IS NOT NULL GROUP BY movie_id
"""
