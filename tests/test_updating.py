"""Tests for the daily update against hand-computed results. The CSV lines are synthetic, and some are deliberately invalid."""

import pytest

from reelrank import tables
from reelrank.plans import common_sql, loading_sql
from reelrank.plans.statistics import STATISTICS_TABLES
from reelrank.plans.updating import delivery_update
from reelrank.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.sites import stopped_before_publishing, write_csv, write_input_tables

FEBRUARY_START_TS = 31 * 86_400
MOVIE_TOTALS = [(1, 3, 3.0, "One"), (2, 1, 4.0, "Two"), (3, 1, 1.0, "Three")]


@pytest.fixture
def update(spark, tmp_path, target):
    input_dir = write_input_tables(
        tmp_path / "site",
        movies=[(1, "One", "War"), (2, "2", "Drama")],
        ratings=[(1, 1, 2.0, 0), (1, 1, 2.0, 0), (1, 2, 4.0, 0)],
        movie_tags=[(1, 1, None, 0)],
    )
    delivery_dir = tmp_path / "delivery"
    write_csv(
        delivery_dir / "movies.csv",
        ["1,One,War", "2,II,Drama", "2,Two,Drama", "2,short", "3,Three,War"],
    )
    write_csv(
        delivery_dir / "ratings.csv",
        [
            "1,1,2,0",
            f"2,1,5,{FEBRUARY_START_TS}",
            f"2,1,5,{FEBRUARY_START_TS}",
            "2,3,1,0",
            "2,2,9,0",
        ],
    )
    write_csv(delivery_dir / "tags.csv", ["1,1,,0", "1,1,new,0"])
    return lambda: collect_sorted_rows(
        delivery_update(spark, input_dir, target, str(delivery_dir))
    )


def test_update_reports_row_counts_and_is_idempotent(spark, update, target):
    expected = [
        ("Movie", 2, 3, 2, 1),
        ("Rating", 3, 5, 2, 1),
        ("Tag", 1, 2, 1, 0),
        ("HotMovie", 2, 3, 2, 0),
        ("HotMovieMonth", 2, 4, 2, 0),
        ("TopMovie", 2, 3, 2, 0),
        ("TopMovieGenres", 2, 2, 1, 0),
        ("TopHotMovie", 2, 3, 3, 0),
    ]
    assert_same_rows(update(), expected)
    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(warehouse.read(tables.TOP_HOT_MOVIE)) == MOVIE_TOTALS
    versions = [
        warehouse.version(table) for table in (*tables.CORE_TABLES, *STATISTICS_TABLES)
    ]
    assert {row[3] for row in update()} == {0}
    assert [
        warehouse.version(table) for table in (*tables.CORE_TABLES, *STATISTICS_TABLES)
    ] == versions


def test_failure_between_merge_and_statistics_causes_no_loss_or_duplicates(
    spark, update, target
):
    with stopped_before_publishing("TopHotMovie", skip=2):
        update()
    update()
    assert (
        collect_sorted_rows(Warehouse(spark, target).read(tables.TOP_HOT_MOVIE))
        == MOVIE_TOTALS
    )


def test_dirty_delivery_inserts_each_new_valid_record_once(spark, odd_site):
    report = {
        row[0]: row[1:] for row in collect_sorted_rows(delivery_update(spark, odd_site))
    }
    connection = connect_duckdb(odd_site)
    for table_name, kind, existing_table, value_col, records_sql in [
        ("Rating", "ratings", "ratings", "rating", common_sql.RATING_RECORDS),
        ("Tag", "tags", "movie_tags", "tag", common_sql.TAG_RECORDS),
    ]:
        rejected_sql = (
            f"SELECT line_id FROM ({loading_sql.CSV_QUARANTINE}) WHERE kind = '{kind}'"
        )
        valid_sql = f"SELECT user_id, movie_id, {value_col}, ts FROM {records_sql} WHERE line_id NOT IN ({rejected_sql})"
        queries = (
            f"FROM {existing_table}",
            f"{valid_sql} EXCEPT FROM {existing_table}",
            rejected_sql,
        )
        existing_count, inserted_count, rejected_count = (
            len(connection.sql(query)) for query in queries
        )
        assert report[table_name] == (
            existing_count,
            existing_count + inserted_count,
            inserted_count,
            rejected_count,
        )
