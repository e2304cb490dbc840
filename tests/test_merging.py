"""Tests for merge jobs: idempotency, incremental loads and failure recovery."""

from pathlib import Path

import pytest

from reelrank import tables
from reelrank.plans import merging, merging_sql
from reelrank.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.sites import make_line_rows, stopped_before_publishing, write_input_tables

JANUARY, FEBRUARY = 0, 31 * 86_400


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (merging.movies_upsert, tables.MOVIE, merging_sql.MOVIES_UPSERT),
        (merging.ratings_upsert, tables.CURRENT_RATING, merging_sql.RATINGS_UPSERT),
        (
            merging.top_hot_movies_incremental,
            tables.MOVIE_TOTAL,
            merging_sql.TOP_HOT_MOVIES_INCREMENTAL,
        ),
        (
            merging.hot_movies_month_backfill,
            tables.HOT_MOVIE_MONTH,
            merging_sql.HOT_MOVIES_MONTH_BACKFILL,
        ),
    ],
    ids=["movies", "ratings", "totals", "months"],
)
def test_merge_recovers_from_failure_and_is_idempotent(
    spark, odd_site, target, job, table, sql
):
    warehouse = Warehouse(spark, target)
    with stopped_before_publishing(table.name, skip=1):
        job(spark, odd_site, target)
    assert warehouse.version(table).number == 1
    assert_matches_sql(job(spark, odd_site, target), connect_duckdb(odd_site), sql)
    merged_version = warehouse.version(table)
    job(spark, odd_site, target)
    assert warehouse.version(table) == merged_version


def test_files_are_processed_once_and_history_is_read_only_on_first_run(
    spark, tmp_path, target
):
    def run_incremental_load(
        batch_name: str, ratings: list[tuple], **files: list[str]
    ) -> list[tuple]:
        input_dir = write_input_tables(
            tmp_path / batch_name,
            movies=[(7, "Seven", "")],
            ratings=ratings,
            ratings_csv=make_line_rows(**files),
        )
        return collect_sorted_rows(
            merging.top_hot_movies_incremental(spark, input_dir, target)
        )

    assert run_incremental_load("monday", [(1, 7, 1.0, 0)], a=["1,7,3,0"]) == [
        (7, 2, 2.0, "Seven", 1)
    ]
    assert run_incremental_load("tuesday", [], b=["1,7,5,0"], a=["1,7,3,0"]) == [
        (7, 3, 3.0, "Seven", 2)
    ]
    assert run_incremental_load("same name, other content", [], a=["1,7,,0"]) == [
        (7, 4, 3.0, "Seven", 3)
    ]


def test_backfill_rewrites_only_affected_month_partitions(spark, tmp_path, target):
    ratings = [(1, 7, 3.0, JANUARY), (1, 7, 3.0, FEBRUARY), (1, 8, 3.0, FEBRUARY)]
    input_dir = write_input_tables(
        tmp_path,
        ratings=ratings,
        ratings_csv=make_line_rows(late=[f"2,7,4,{FEBRUARY}"]),
    )
    counts = collect_sorted_rows(
        merging.hot_movies_month_backfill(spark, input_dir, target)
    )
    assert counts == [(7, 197001, 1, False), (7, 197002, 2, True), (8, 197002, 1, True)]
    latest_folder = Warehouse(spark, target).version(tables.HOT_MOVIE_MONTH).base[-1]
    written_df = spark.read.parquet(
        str(Path(target, "HotMovieMonth", "data", latest_folder, "yearmonth"))
    )
    assert {row.yearmonth for row in written_df.collect()} == {197002}


def test_late_and_duplicate_ratings_do_not_overwrite_newer_ones(spark, tmp_path):
    existing_ratings = [
        (1, 7, 2.0, 50),
        (2, 7, 2.0, 50),
        (3, 7, 2.0, 50),
        (4, 7, 5.0, None),
    ]
    incoming_lines = [
        "1,7,5,49",
        "1,7,5,",
        "2,7,2,50",
        "3,7,2.5,50",
        "4,7,1,0",
        "5,7,1,",
    ]
    input_dir = write_input_tables(
        tmp_path,
        ratings=existing_ratings,
        ratings_csv=make_line_rows(new=incoming_lines),
    )
    assert collect_sorted_rows(merging.ratings_upsert(spark, input_dir)) == [
        (1, 7, 2.0, 50, "kept"),
        (2, 7, 2.0, 50, "kept"),
        (3, 7, 2.5, 50, "updated"),
        (4, 7, 1.0, 0, "updated"),
        (5, 7, 1.0, None, "inserted"),
    ]
