"""Tests for scalability and skew handling: salted joins, distributed row numbering and physical plans."""

import random
from statistics import median
from unittest import mock

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from reelrank.operators import tags
from reelrank.operators.joins import find_hot_keys, lookup_join
from reelrank.operators.ranking import add_global_row_number
from reelrank.plans import pages, statistics, views
from tests.comparison import collect_sorted_rows
from tests.sites import settings, write_input_tables

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_facts_df(spark):
    key_expr = (
        "CASE WHEN id % 4 < 2 THEN 7 WHEN id % 4 = 2 THEN NULL ELSE id % 500 END AS key"
    )
    return spark.range(4000, numPartitions=40).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    facts_df = make_skewed_facts_df(spark)
    dimension_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(facts_df, dimension_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(dimension_df, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(spark, tight_limits):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(
            make_skewed_facts_df(spark), spark.range(300).toDF("key"), "key", "left"
        )
        assert (
            max(
                count
                for _, count in joined_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 1600
        )


def test_hot_key_is_spread_when_facts_are_partitioned_by_join_key(spark, tight_limits):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(
            make_skewed_facts_df(spark).repartition(5, "key"),
            spark.range(300).toDF("key"),
            "key",
            "left",
        )
        assert (
            max(
                count
                for _, count in joined_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 1600
        )


def test_find_hot_keys_handles_thousands_of_keys(spark):
    assert (
        len(
            find_hot_keys(
                spark.range(9000).selectExpr("id % 3000 AS key"), "key", limit=2
            )
        )
        == 3000
    )


def test_find_hot_keys_estimates_counts_from_sample(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, 7, id % 5000) AS key")
    assert find_hot_keys(df, "key", limit=20_000) == {
        7: pytest.approx(200_000, rel=0.1)
    }


def test_median_of_continuous_ratings_is_exact_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    ratings_by_movie = {
        7: [rng.random() for _ in range(3000)],
        1: [2.0, 2.0, 5.0],
        9: [rng.random() for _ in range(501)],
    }
    ratings = [
        (1, movie_id, rating, 0)
        for movie_id, values in ratings_by_movie.items()
        for rating in [*values, None]
    ]
    input_dir = write_input_tables(
        tmp_path,
        movies=[(movie_id, "", "") for movie_id in ratings_by_movie],
        ratings=ratings,
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = pages.movie_pages(spark, input_dir).collect()
    assert {row.movie_id: row.median for row in actual} == {
        movie_id: median(values) for movie_id, values in ratings_by_movie.items()
    }


def test_movies_with_many_tags_are_salted_and_scored_on_all_tags(
    spark, tight_limits, plan_of
):
    tag_ids_by_movie = {7: range(400), 8: range(400), 9: range(400, 402)}
    rows = [
        (movie_id, f"tag {tag_id}")
        for movie_id, tag_ids in tag_ids_by_movie.items()
        for tag_id in tag_ids
    ]
    pairs_df = tags.find_similar_pairs(
        tags.compute_tfidf_weights(
            spark.createDataFrame(rows, "movie_id long, tag string")
        )
    )
    assert "_salt" in plan_of(pairs_df)
    assert [tuple(row) for row in pairs_df.collect()] == [(7, 8, pytest.approx(1))]


def test_genre_report_uses_aqe_skew_join_for_hot_movie(spark, tmp_path, plan_of):
    movies_df = spark.range(50).selectExpr(
        "id AS movie_id", "'' AS title", "'Drama' AS genres"
    )
    users_df = spark.range(40_000, numPartitions=8).toDF("user_id")
    events_df = users_df.selectExpr(
        "*",
        "if(user_id % 11 = 0, user_id % 50, 7) AS movie_id",
        "4d AS rating",
        "0 AS ts",
    )
    input_tables = {
        "movies": movies_df,
        "ratings": events_df,
        "movie_tags": events_df.limit(3).withColumn("tag", lit("fun")),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        report_df = views.sql_genre_year_report(spark, str(tmp_path))
        assert report_df.collect() == [("drama", 1970, 40_000, 40_000, 50, 4.0, 3)]
        assert "skew=true" in plan_of(report_df)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_global_row_number(
            spark.range(1000, numPartitions=5), [desc("id")], "place", start=1
        )
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.collect()) == [(n, 1000 - n) for n in range(1000)]


def test_charts_prune_columns_and_limit_groups_before_shuffle(
    spark, small_site, plan_of
):
    plan = plan_of(statistics.hot_movies_by_genre(spark, small_site))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "row_number(), 50, Partial" in plan


def test_year_filter_is_pushed_down_to_scan(spark, small_site, plan_of):
    assert "GreaterThanOrEqual(ts,946684800)" in plan_of(
        statistics.movie_daily_heat(spark, small_site, year=2000)
    )


@pytest.mark.parametrize(
    "job",
    [
        statistics.top_movies_by_month_genre,
        pages.user_history_lookup,
    ],
)
def test_large_tables_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, odd_site, tight_limits, plan_of, job
):
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(plan_of(df)) or action(df)

    patches = {
        "write": property(with_plan_capture(dataframe_cls.write.fget)),
        "checkpoint": with_plan_capture(dataframe_cls.checkpoint),
    }
    with mock.patch.multiple(dataframe_cls, **patches):
        plans.append(plan_of(job(spark, odd_site)))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Cartesian", "Broadcast", "BatchEvalPython")
    )
