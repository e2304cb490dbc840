"""SQL interface to the base tables and the output tables of the other jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, monotonically_increasing_id

from reelrank import tables
from reelrank.functions.fields import row_as_json
from reelrank.operators.partitioning import estimate_aggregation_tasks
from reelrank.operators.statistics import parse_movie_genres
from reelrank.plans.statistics import (
    PREVIEW_ROWS,
    STATISTICS_TABLES,
    statistics_refresh,
)
from reelrank.sources.inputs import Inputs
from reelrank.sources.warehouse import Warehouse

# SQL UDFs on Unix epoch seconds, available to queries. Spark inlines them, so they cost no more than built-ins.
SQL_FUNCTIONS = (
    "utc_day(ts BIGINT) RETURNS DATE RETURN date_from_unix_date(int(floor(ts / 86400)))",
    "year_month(ts BIGINT) RETURNS INT RETURN year(utc_day(ts)) * 100 + month(utc_day(ts))",
)

# Pre-aggregate ratings and tags per movie before the genre join; only the distinct user count needs the raw rows.
GENRE_YEAR_REPORT = """
WITH rated AS (
    SELECT user_id, movie_id, rating, year(utc_day(ts)) AS year FROM Rating WHERE ts IS NOT NULL
), tagged AS (
    SELECT movie_id, year(utc_day(ts)) AS year FROM Tag WHERE ts IS NOT NULL
), by_movie AS (
    SELECT movie_id, year, count(*) AS ratings, count(rating) AS given, sum(rating) AS total, 0 AS tags
    FROM rated GROUP BY movie_id, year
    UNION ALL
    SELECT movie_id, year, 0, 0, NULL, count(*) FROM tagged GROUP BY movie_id, year
), activity AS (
    SELECT genre, year, sum(ratings) AS rating_count, count_if(ratings > 0) AS movie_count,
           try_divide(sum(total), sum(given)) AS avg, sum(tags) AS tag_count
    FROM by_movie JOIN MovieGenre USING (movie_id) GROUP BY genre, year
), visits AS (
    SELECT /*+ REPARTITION({tasks}, genre, year, user_id) */ genre, year, user_id
    FROM rated JOIN MovieGenre USING (movie_id) WHERE user_id IS NOT NULL
), raters AS (
    SELECT genre, year, count(DISTINCT user_id) AS user_count FROM visits GROUP BY genre, year
)
SELECT genre, year, rating_count, coalesce(user_count, 0) AS user_count, movie_count, avg, tag_count
FROM activity LEFT JOIN raters USING (genre, year)
"""

OVERVIEW_QUERIES = (
    "SELECT title, count, avg FROM TopHotMovie ORDER BY count DESC, movie_id",
    "SELECT yearmonth, sum(count) AS ratings FROM HotMovieMonth GROUP BY yearmonth ORDER BY yearmonth DESC",
    "SELECT genre, title FROM TopMovieGenres JOIN Movie ON movie_id = recommendations[0].movie_id ORDER BY genre",
    "SELECT tag, year_month(min(ts)) AS since, count(*) AS uses FROM Tag GROUP BY tag ORDER BY uses DESC, tag",
    "SELECT user_id, count(*) AS ratings FROM Rating GROUP BY user_id ORDER BY ratings DESC, user_id",
)


def register_views(
    spark: SparkSession, source: str, results: str | None = None
) -> None:
    """Register the base tables, MovieGenre and the tables in the ``results`` warehouse as temporary views.

    Each view is a snapshot of its table at registration time.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, results or source)
    views = {
        table.name: warehouse.read(table)
        for table in tables.ALL_TABLES
        if warehouse.exists(table)
    }
    views |= {
        table.name: inputs.read(table)
        for table in tables.CORE_TABLES
        if inputs.has(table)
    }
    if inputs.has(tables.MOVIE):
        # AQE can split a join skewed by a popular movie only if this side does not come directly from an aggregate.
        movie_genres_df = parse_movie_genres(inputs.movies).hint("rebalance")
        views["MovieGenre"] = movie_genres_df.select(
            "movie_id", explode("names").alias("genre")
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def run_sql(
    spark: SparkSession, source: str, statement: str, results: str | None = None
) -> DataFrame:
    """Run a read-only SQL query against the base and result tables, each exposed as a view of the same name."""
    register_views(spark, source, results)
    return _run_read_only_query(spark, statement)


def sql_genre_year_report(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate ratings, distinct users, movies and tags per genre and year using Spark SQL."""
    num_tasks = estimate_aggregation_tasks(spark, Inputs(spark, source).ratings.count())
    return run_sql(spark, source, GENRE_YEAR_REPORT.format(tasks=num_tasks))


def sql_interface(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    statements: Sequence[str] = OVERVIEW_QUERIES,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first rows of each query as JSON, after building any statistics tables missing from ``target``."""
    warehouse = Warehouse(spark, target)
    if missing_tables := [
        table.name for table in STATISTICS_TABLES if not warehouse.exists(table)
    ]:
        statistics_refresh(spark, source, warehouse.root, missing_tables)
    register_views(spark, source, warehouse.root)

    def preview_query(statement: str) -> DataFrame:
        return (
            _run_read_only_query(spark, statement)
            .limit(preview_rows)
            .coalesce(1)
            .select(
                lit(statement).alias("statement"),
                (monotonically_increasing_id() + 1).cast("int").alias("row_no"),
                row_as_json().alias("answer"),
            )
        )

    return reduce(DataFrame.union, map(preview_query, statements))


def _run_read_only_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run the statement inside parentheses, where only queries parse, so DDL and DML fail before executing."""
    return spark.sql(f"({statement.strip().removesuffix(';')}\n)")
