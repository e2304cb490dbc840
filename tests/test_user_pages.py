"""Tests that user pages at scale produce the same recommendation lists without exploding them. All data is synthetic."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelrank import limits, tables
from reelrank.operators import vectors
from reelrank.operators.pages import recommend_with_fallback
from reelrank.plans import pages, pages_sql
from reelrank.sources.inputs import Inputs
from reelrank.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.sites import settings, write_input_tables
from tests.test_large_tables import NO_BROADCAST_CONF, get_executed_plan


def test_titles_are_joined_after_single_shuffle_without_explode(spark, odd_site):
    inputs = Inputs(spark, odd_site)
    plan = get_executed_plan(
        recommend_with_fallback(
            inputs.ratings, inputs.movies, inputs.user_vectors, inputs.movie_vectors
        )
    )
    assert "Generate" not in plan and "collect_list" not in plan
    assert plan.count(" Exchange ") == 1 and plan.rindex("Join") < plan.index(
        " Exchange "
    )


@pytest.mark.parametrize(
    "chosen", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_pages_are_written_sorted_by_user_id(spark, odd_site, target, chosen):
    with settings(spark, chosen):
        actual = collect_sorted_rows(
            pages.user_recs_with_fallback(spark, odd_site, target)
        )
    assert_same_rows(
        actual,
        connect_duckdb(odd_site).sql(pages_sql.USER_RECS_WITH_FALLBACK).fetchall(),
    )
    files = sorted(Warehouse(spark, target).read(tables.USER_PAGE).inputFiles())
    user_ids = [
        user_id
        for file_uri in files
        for user_id in pq.read_table(urlparse(file_uri).path)["user_id"].to_pylist()
    ]
    assert user_ids == sorted({row[0] for row in actual})


def test_partition_count_does_not_grow_with_catalogue_size(spark):
    users_df = spark.range(100).selectExpr("id AS user_id", "array(1D) AS features")
    movies_df = spark.range(1000).selectExpr(
        "id AS movie_id", "array(double(id)) AS features"
    )
    with settings(spark, {**NO_BROADCAST_CONF, limits.MAX_SCORES_PER_TASK.name: 2000}):
        small_catalogue_partitions, large_catalogue_partitions = (
            vectors.recommend_for_users(users_df, catalogue_df).rdd.getNumPartitions()
            for catalogue_df in (movies_df.limit(10), movies_df)
        )
    assert small_catalogue_partitions == large_catalogue_partitions
