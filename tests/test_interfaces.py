"""Tests for the SQL views and the command-line interface."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import ParseException

from reelrank import cli
from reelrank.plans import statistics, views
from tests.comparison import collect_sorted_rows


def test_sql_can_query_base_and_result_tables(spark, odd_site, target):
    stored_df = statistics.hot_movies_month(spark, odd_site, target)
    base_table_query = (
        "SELECT movie_id, count(movie_id), year_month(ts) FROM Rating GROUP BY ALL;"
    )
    assert collect_sorted_rows(
        views.run_sql(spark, odd_site, base_table_query)
    ) == collect_sorted_rows(stored_df)
    assert collect_sorted_rows(
        views.run_sql(spark, odd_site, "SELECT * FROM HotMovieMonth -- all", target)
    ) == collect_sorted_rows(stored_df)


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW Movie", "SET spark.sql.ansi.enabled=false", "SELECT 1; SELECT 2"],
)
def test_sql_rejects_commands_and_multiple_statements(spark, small_site, statement):
    with pytest.raises(ParseException):
        views.run_sql(spark, small_site, statement)


@pytest.mark.parametrize("folder", ["small_site", "odd_site"])
def test_previews_limit_rows_and_preserve_order(spark, request, folder):
    folder = request.getfixturevalue(folder)
    previews = views.sql_interface(spark, folder, preview_rows=3).collect()
    assert sorted(row[:2] for row in previews) == sorted(
        (sql, row_no) for sql in views.OVERVIEW_QUERIES for row_no in (1, 2, 3)
    )
    top_counts = [
        json.loads(row.answer)["count"]
        for row in sorted(previews)
        if row.statement == views.OVERVIEW_QUERIES[0]
    ]
    counts = [
        row["count"] for row in statistics.top_hot_movies(spark, folder).collect()
    ]
    assert top_counts == sorted(counts, reverse=True)[:3]


def test_readme_documents_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"- `{name}`: " not in readme] == []


def test_cli_writes_and_shows_result(spark, small_site, tmp_path, capsys):
    output_path = str(tmp_path / "chart")
    with mock.patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "hot_movies_by_genre",
                "--source",
                small_site,
                "--k",
                "2",
                "--output",
                output_path,
                "--show",
                "1",
            ]
        )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        statistics.hot_movies_by_genre(spark, small_site, k=2)
    )
    assert "only showing top 1 row" in capsys.readouterr().out
