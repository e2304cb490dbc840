"""Tests for statistics on small, hand-checked inputs and for the tables the jobs write."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from reelrank import tables
from reelrank.operators.statistics import (
    top_rated_per_chart_genre,
    compute_movie_totals,
)
from reelrank.plans import statistics, statistics_sql
from reelrank.sources.inputs import Inputs
from reelrank.sources.warehouse import Warehouse
from tests.comparison import connect_duckdb, collect_sorted_rows
from tests.sites import write_input_tables


def test_genre_lists_match_substrings_and_break_ties_by_id(spark, tmp_path):
    movies = [
        (1, "", "Postwar|Drama"),
        (2, "", "WAR|war"),
        (3, "", "Children"),
        (4, "", "Drama"),
        (5, "", "War"),
    ]
    ratings = [
        (1, 1, 4.0, 0),
        (1, 2, 3.0, 0),
        (2, 2, 5.0, 0),
        (1, 3, 5.0, 0),
        (1, 4, 4.5, 0),
        (1, 5, None, 0),
    ]
    inputs = Inputs(spark, write_input_tables(tmp_path, movies=movies, ratings=ratings))
    top_by_genre = dict(
        top_rated_per_chart_genre(
            compute_movie_totals(inputs.ratings), inputs.movies
        ).collect()
    )
    assert top_by_genre == {"War": [(1, 4.0), (2, 4.0)], "Drama": [(4, 4.5), (1, 4.0)]}


def test_monthly_counts_use_utc_and_are_zero_for_null_movie_id(spark, tmp_path):
    ratings = [
        (1, 1, 3.0, -1),
        (1, 1, 3.0, 1262303999),
        (1, 1, None, None),
        (1, None, 3.0, 0),
    ]
    counts = collect_sorted_rows(
        statistics.hot_movies_month(
            spark, write_input_tables(tmp_path, ratings=ratings)
        )
    )
    assert set(counts) == {
        (1, 1, 196912),
        (1, 1, 200912),
        (1, 1, None),
        (None, 0, 197001),
    }


def test_filters_by_genres_min_ratings_and_year(spark, tmp_path):
    year_start_ts = 946_684_800
    ratings = [
        (1, 1, 4.0, year_start_ts - 1),
        (2, 1, 3.0, year_start_ts - 1),
        (3, 1, None, year_start_ts),
        (1, 2, 5.0, 0),
    ]
    input_dir = write_input_tables(
        tmp_path, movies=[(1, "", "Children"), (2, "", "Drama")], ratings=ratings
    )
    assert collect_sorted_rows(
        statistics.top_movies_by_genre(spark, input_dir, genres=["Children"])
    ) == [("Children", 1, 1, 3.5)]
    assert collect_sorted_rows(
        statistics.top_movies(spark, input_dir, min_ratings=2)
    ) == [(1, 3.5)]
    daily_rows = collect_sorted_rows(
        statistics.movie_daily_heat(spark, input_dir, year=2000)
    )
    assert len(daily_rows) == 366 and [row for row in daily_rows if row[2]] == [
        (1, date(2000, 1, 1), 1)
    ]


def test_hot_movies_are_written_sorted_and_previewed(spark, small_site, capsys):
    stored_df = statistics.hot_movies(spark, small_site)
    counts = [
        count
        for path in sorted(stored_df.inputFiles())
        for count in pq.read_table(path)["count"].to_pylist()
    ]
    assert counts == sorted(counts, reverse=True)
    preview_cells = [
        line.split("|")[2].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert preview_cells == ["count", *map(str, counts[:10])]


def test_refresh_writes_selected_tables_and_is_idempotent(spark, small_site, target):
    warehouse = Warehouse(spark, target)
    statistics.statistics_refresh(spark, small_site, target, only=["TopMovieGenres"])
    assert [
        table for table in statistics.STATISTICS_TABLES if warehouse.exists(table)
    ] == [tables.TOP_MOVIE_GENRES]
    first_run_rows = collect_sorted_rows(warehouse.read(tables.TOP_MOVIE_GENRES))
    assert statistics.statistics_refresh(spark, small_site, target).count() == 5
    assert (
        collect_sorted_rows(warehouse.read(tables.TOP_MOVIE_GENRES)) == first_run_rows
    )
    with pytest.raises(ValueError, match="no such statistics: Movie"):
        statistics.statistics_refresh(spark, small_site, target, only=["Movie"])


@pytest.mark.parametrize("folder", ["site", "odd_site"])
def test_audience_estimates_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_counts = {
        row[:3]: row[3]
        for row in connect_duckdb(folder)
        .sql(statistics_sql.EXACT_GENRE_AUDIENCE)
        .fetchall()
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(statistics.approx_genre_audience(spark, folder))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - user_count) <= max(2, 0.05 * user_count)
        for key, user_count in exact_counts.items()
    )
