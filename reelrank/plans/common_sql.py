"""DuckDB SQL fragments shared by the reference queries. They favour easy verification over performance."""

WHITESPACE_CHARS = r" \t\n\x0B\f\r"
EVENT_TIME = "make_timestamp(ts::BIGINT * 1000000)"
YEARMONTH = f"(year({EVENT_TIME}) * 100 + month({EVENT_TIME}))::INT"
IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
USABLE_RATINGS = f"(SELECT * FROM ratings WHERE {IS_USABLE})"
NEWEST_FIRST = "ts DESC NULLS LAST, rating DESC"

GENRES = """(
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, lower(trim(unnest(string_split(genres, '|')), ' ')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)')
)"""

TAG_COUNTS = f"""(
    SELECT movie_id, trim(regexp_replace(lower(tag), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ') AS term, count(*) AS tf
    FROM movie_tags WHERE movie_id IS NOT NULL AND term <> '' GROUP BY ALL
)"""


def fields(lines_table: str) -> str:
    """Build a subquery that parses CSV lines into a list ``f`` of unquoted fields, skipping headers and blank lines."""
    return f"""(
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    ) AS f
    FROM {lines_table} WHERE line_no > 1 AND regexp_matches(line, '[^{WHITESPACE_CHARS}]')
)"""


def _parse_integer(field: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {sql_type}) END"


_PARSED_RATING = rf"""CASE
        WHEN regexp_full_match(f[3], '[{WHITESPACE_CHARS}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{WHITESPACE_CHARS}]*')
        AND isfinite(try_cast(f[3] AS DOUBLE)) THEN try_cast(f[3] AS DOUBLE) END"""
_ID_COLUMNS = f"{_parse_integer('f[1]', 'BIGINT')} AS user_id, {_parse_integer('f[2]', 'BIGINT')} AS movie_id"
_TS_COLUMN = f"{_parse_integer('f[4]', 'INT')} AS ts"

MOVIE_RECORDS = f"""(
    SELECT *, {_parse_integer("f[1]", "BIGINT")} AS movie_id, f[2] AS title, f[3] AS genres FROM {fields("movies_csv")}
)"""
RATING_RECORDS = f"(SELECT *, {_ID_COLUMNS}, {_PARSED_RATING} AS rating, {_TS_COLUMN} FROM {fields('ratings_csv')})"
TAG_RECORDS = (
    f"(SELECT *, {_ID_COLUMNS}, f[3] AS tag, {_TS_COLUMN} FROM {fields('tags_csv')})"
)

DELIVERED_MOVIES = f"""(
    SELECT movie_id, title, genres FROM {MOVIE_RECORDS} WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)"""


def rank_column(partition_by: str, score: str, tie_breaker: str = "movie_id") -> str:
    """Build the ``pos`` column, which ranks the rows in each partition by descending score."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC, {tie_breaker}))::INT AS pos"
