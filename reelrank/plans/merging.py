"""Incremental jobs that merge an incoming batch into stored tables instead of recomputing them.

Each job bootstraps its table from historical data if it is missing from the target, then writes only
the changes in a single atomic commit. The jobs are idempotent: reapplying a batch has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank import tables
from reelrank.operators import merging
from reelrank.operators.statistics import (
    sum_by_keys,
    compute_monthly_totals,
    compute_movie_totals,
    join_movie_titles,
    with_mean,
)
from reelrank.sources import delivery
from reelrank.sources.inputs import Inputs
from reelrank.sources.ledger import claim_new_files
from reelrank.sources.scratch import materialize
from reelrank.sources.warehouse import Warehouse
from reelrank.tables import Table


def movies_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert incoming movies into Movie, and return the catalogue with each movie's merge ``outcome``."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(tables.MOVIE):
        warehouse.replace(tables.MOVIE, inputs.movies)
    incoming = merging.get_latest_movies(
        delivery.parse_lines(inputs.read(tables.MOVIE_LINE), delivery.MOVIES)
    )
    return _upsert_with_outcomes(
        warehouse,
        tables.MOVIE,
        merging.detect_movie_changes(Inputs(spark, warehouse.root).movies, incoming),
    )


def ratings_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert incoming ratings into CurrentRating, and return it with each user-movie pair's merge ``outcome``."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(tables.CURRENT_RATING):
        warehouse.replace(
            tables.CURRENT_RATING, merging.get_latest_ratings(inputs.ratings)
        )
    incoming = merging.get_latest_ratings(
        delivery.parse_lines(inputs.read(tables.RATING_LINE), delivery.RATINGS)
    )
    changes = merging.detect_rating_changes(
        warehouse.read(tables.CURRENT_RATING), incoming
    )
    return _upsert_with_outcomes(warehouse, tables.CURRENT_RATING, changes)


def top_hot_movies_incremental(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the counts and means in MovieTotal from new rating files, without rescanning historical ratings."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    table = tables.MOVIE_TOTAL
    if not warehouse.exists(table):
        warehouse.replace(
            table,
            with_mean(compute_movie_totals(inputs.ratings)).withColumn("added", lit(0)),
        )
    if claim := claim_new_files(warehouse, table, inputs.read(tables.RATING_LINE)):
        records = delivery.parse_lines(claim.lines, delivery.RATINGS).filter(
            col("movie_id").isNotNull()
        )
        increments = materialize(
            compute_movie_totals(records).withColumn("added", col("count"))
        )
        existing = (
            warehouse.read(table).drop("avg").join(increments, "movie_id", "left_semi")
        )
        warehouse.upsert(
            table,
            with_mean(sum_by_keys(existing.unionByName(increments), "movie_id")),
            claim.marks,
        )
    return join_movie_titles(warehouse.read(table), inputs.movies, "added")


def hot_movies_month_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill HotMovieMonth from new rating files, overwriting only the affected months.

    Returns monthly counts for all movies, with ``touched`` set for months that have ratings in the incoming batch.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    table = tables.HOT_MOVIE_MONTH
    if not warehouse.exists(table):
        warehouse.replace(table, compute_monthly_totals(inputs.ratings))
    lines = inputs.read(tables.RATING_LINE)
    if claim := claim_new_files(warehouse, table, lines):
        increments = materialize(_compute_monthly_counts(claim.lines))
        # Safe to collect: 32-bit timestamps in seconds span at most 1,633 months.
        months = [
            row.yearmonth for row in increments.select("yearmonth").distinct().collect()
        ]
        existing = warehouse.lookup(table, "yearmonth", months)
        warehouse.replace_where(
            table,
            "yearmonth",
            months,
            sum_by_keys(existing.union(increments), *table.key),
            claim.marks,
        )
    affected_months = (
        _compute_monthly_counts(lines)
        .select("yearmonth", lit(True).alias("touched"))
        .distinct()
    )
    counts = (
        warehouse.read(table)
        .dropna()
        .join(affected_months, "yearmonth", "left")
        .fillna(False)
    )
    return counts.select("movie_id", "yearmonth", "count", "touched")


def _upsert_with_outcomes(
    warehouse: Warehouse, table: Table, changes: DataFrame
) -> DataFrame:
    changes = materialize(changes)
    if not changes.isEmpty():
        warehouse.upsert(table, changes)
    outcomes = changes.select(*table.key, "outcome")
    return (
        warehouse.read(table)
        .join(outcomes, list(table.key), "left")
        .fillna("kept", ["outcome"])
    )


def _compute_monthly_counts(lines: DataFrame) -> DataFrame:
    records = delivery.parse_lines(lines, delivery.RATINGS).dropna(
        subset=["movie_id", "ts"]
    )
    return tables.HOT_MOVIE_MONTH.conform(compute_monthly_totals(records))
