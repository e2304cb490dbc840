"""DuckDB reference queries for :mod:`reelrank.plans.content`, evaluated per movie and per pair."""

from reelrank.plans.common_sql import (
    DELIVERED_MOVIES,
    WHITESPACE_CHARS,
    TAG_COUNTS,
    rank_column,
)
from reelrank.plans.scoring_sql import VECTOR_COSINES

_RANK_COLUMN = rank_column("movie_id", "score", "similar_id")


def _term_counts(movies: str) -> str:
    terms = f"regexp_split_to_array(replace(lower(genres), '(no genres listed)', ''), '[|{WHITESPACE_CHARS}]')"
    return f"""(
    SELECT movie_id, term, count(*) AS tf FROM (SELECT movie_id, unnest({terms}) AS term FROM {movies})
    WHERE term <> '' GROUP BY ALL
)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor} % {2**32})"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + {value} // {2 ** (32 - bits)})"


# Hash each token with MurmurHash3 (x86, 32-bit, seed 42) to match Spark's HashingTF.
_BUCKET_COUNTS = f"""(
    WITH tokens AS (
        SELECT movie_id, unnest(regexp_split_to_array(text, '[|{WHITESPACE_CHARS}]')) AS token
        FROM (SELECT movie_id, regexp_replace(lower(genres), '[|{WHITESPACE_CHARS}]+$', '') AS text FROM movies) WHERE text <> ''
    ), words AS (
        SELECT token, strlen(token) AS size, list_transform(range(size // 4 + 1), lambda w: list_sum(list_transform(
            range(4), lambda b: ('0x0' || substr(hex(token), 8 * w + 2 * b + 1, 2))::BIGINT << (8 * b)
        ))) AS words
        FROM (SELECT DISTINCT token FROM tokens)
    ), mixed AS (
        SELECT *, list_transform(words, lambda k: {_multiply_uint32(_rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593)}) AS ks
        FROM words
    ), folded AS (
        SELECT token, xor(xor(ks[-1], size), list_reduce(
            ks[:size // 4], lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % {2**32}, 42::HUGEINT
        )) AS h1
        FROM mixed
    ), hashes AS (
        SELECT token, {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2, {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
               (xor(h3, h3 >> 16) + {2**31}) % {2**32} - {2**31} AS signed_hash
        FROM folded
    )
    SELECT movie_id, ((signed_hash % 50 + 50) % 50)::INT AS term, count(*) AS tf
    FROM tokens JOIN hashes USING (token) GROUP BY ALL
)"""


def _weights(
    term_counts: str, document_count: str = "SELECT count(*) FROM movies"
) -> str:
    """Build the TF-IDF CTEs ``counts``, ``idfs`` and ``units`` (L2-normalised weights)."""
    return f"""counts AS {term_counts},
idfs AS (SELECT term, ln((({document_count}) + 1) / (count(*) + 1)) AS idf FROM counts GROUP BY term),
units AS {_normalized_weights("counts")}"""


def _normalized_weights(term_counts: str) -> str:
    return f"""(
    SELECT movie_id, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY movie_id)) AS unit
    FROM {term_counts} JOIN idfs USING (term) WHERE idf > 0
)"""


def _cosine_similarities(left: str = "units") -> str:
    return f"""(
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.unit * b.unit) AS score
    FROM {left} a JOIN units b ON a.term = b.term AND a.movie_id <> b.movie_id GROUP BY ALL HAVING round(score, 9) > 0.6
)"""


_EXACT_TERM_CTES = _weights(_term_counts("movies"))
_HASHED_TERM_CTES = _weights(_BUCKET_COUNTS)
_TAG_TERM_CTES = _weights(TAG_COUNTS, "SELECT count(DISTINCT movie_id) FROM counts")
_RANKED_LISTS = (
    f"SELECT movie_id, {_RANK_COLUMN}, similar_id, score FROM {_cosine_similarities()}"
)

CONTENT_RECS = f"WITH {_HASHED_TERM_CTES} {_RANKED_LISTS}"

CONTENT_RECS_EXACT_TERMS = f"WITH {_EXACT_TERM_CTES} {_RANKED_LISTS}"

CONTENT_RECS_TOPK = f"""
SELECT *, count(*) OVER (PARTITION BY movie_id) AS neighbour_count FROM ({CONTENT_RECS_EXACT_TERMS}) QUALIFY pos <= 20
"""

CONTENT_RECS_NEW_MOVIES = f"""
WITH {_EXACT_TERM_CTES}, newcomers AS (SELECT * FROM {DELIVERED_MOVIES} ANTI JOIN movies USING (movie_id))
SELECT movie_id, {_RANK_COLUMN}, similar_id, score FROM {_cosine_similarities(_normalized_weights(_term_counts("newcomers")))} QUALIFY pos <= 20
"""

CONTENT_USER_RECS = f"""
WITH {_EXACT_TERM_CTES}, tastes AS (
    SELECT user_id, term, sum(unit) AS weight, sqrt(sum(pow(sum(unit), 2)) OVER (PARTITION BY user_id)) AS length
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4 AND user_id IS NOT NULL)
    JOIN units USING (movie_id) GROUP BY user_id, term
), scores AS (
    SELECT user_id, movie_id, sum(weight / length * unit) AS score FROM tastes JOIN units USING (term) GROUP BY ALL
)
SELECT user_id, {rank_column("user_id", "score")}, movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY pos <= 20
"""

HYBRID_MOVIE_RECS = f"""
WITH {_EXACT_TERM_CTES}, agreed AS (
    SELECT movie_id, similar_id, c.score AS content_score, v.score AS vector_score, (c.score + v.score) / 2 AS score
    FROM {_cosine_similarities()} c JOIN {VECTOR_COSINES} v USING (movie_id, similar_id) WHERE round(v.score, 9) > 0.2
)
SELECT movie_id, {_RANK_COLUMN}, similar_id, content_score, vector_score, score FROM agreed QUALIFY pos <= 20
"""

GENRE_TFIDF_VECTORS = f"""
WITH {_HASHED_TERM_CTES}
SELECT movie_id, title AS name, term AS bucket, tf::INT AS tf, idf, tf * idf AS weight
FROM counts JOIN idfs USING (term) JOIN movies USING (movie_id)
"""

TAG_TFIDF_WEIGHTS = f"""
WITH {_TAG_TERM_CTES} SELECT movie_id, term, tf, idf, tf * idf AS weight FROM counts JOIN idfs USING (term)
"""

TAG_RECS = f"WITH {_TAG_TERM_CTES} {_RANKED_LISTS}"

SIMILAR_TAG_PAIRS = f"WITH {_TAG_TERM_CTES} SELECT * FROM {_cosine_similarities()} WHERE movie_id < similar_id"
