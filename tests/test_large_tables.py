"""Tests that tables over the broadcast or task limit give the same results in bounded memory, with no vector shuffle."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from reelrank import limits
from reelrank.operators import new_words, trending, vectors
from reelrank.operators.search import dense, tiles
from reelrank.operators.search.shortlists import Cutoff
from reelrank.plans import pages, retraining, reviews, views
from reelrank.sources import scratch
from reelrank.sources.files import Folder
from reelrank.sources.inputs import Inputs
from reelrank.streaming import jobs
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.sites import settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_BYTES.name: 1,
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_unmounted_shared_dir():
    """Simulate a shared directory with no local mount, which only Spark's own readers can access."""
    return mock.patch.object(Folder, "mount", None)


@contextmanager
def without_sending_vectors(spark):
    with settings(spark, NO_BROADCAST_CONF), mock.patch.object(
        GroupedData, "cogroup", side_effect=AssertionError
    ):
        yield


def list_shared_files(spark, pattern: str) -> set[Path]:
    """List matching scratch and checkpoint paths for this application only, as others may share the directory."""
    folders = (
        scratch.new_scratch_path(spark, "unused").rpartition("/")[0],
        spark.sparkContext.getCheckpointDir(),
    )
    return {
        path
        for folder in folders
        for path in Path(Folder(spark.sparkContext, folder).mount).rglob(pattern)
    }


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_model_predictions_do_not_shuffle_ratings(spark, odd_site, how):
    inputs = Inputs(spark, odd_site)
    args = inputs.ratings, inputs.user_vectors, inputs.movie_vectors, how
    expected = collect_sorted_rows(vectors.predict(*args))
    with settings(spark, NO_BROADCAST_CONF):
        predictions_df = vectors.predict(*args)
        assert "Exchange" not in get_executed_plan(predictions_df)
        assert_same_rows(collect_sorted_rows(predictions_df), expected)
        with simulate_unmounted_shared_dir():
            assert_same_rows(collect_sorted_rows(vectors.predict(*args)), expected)


def test_large_catalogue_search_does_not_replicate_either_side(
    spark, odd_site, tight_limits
):
    inputs = Inputs(spark, odd_site)
    recs_df = vectors.recommend_for_users(
        inputs.user_vectors, inputs.movie_vectors, seen=inputs.ratings
    )
    assert "Generate" not in get_executed_plan(recs_df)
    with simulate_unmounted_shared_dir():
        tiled_df = vectors.recommend_for_users(
            inputs.user_vectors, inputs.movie_vectors, seen=inputs.ratings
        )
    assert_same_rows(collect_sorted_rows(recs_df), collect_sorted_rows(tiled_df))


def test_large_model_retraining_does_not_shuffle_vectors(spark, odd_site):
    expected = collect_sorted_rows(
        retraining.als_warm_start(spark, odd_site, iterations=2)
    )
    with without_sending_vectors(spark):
        assert_same_rows(
            collect_sorted_rows(
                retraining.als_warm_start(spark, odd_site, iterations=2)
            ),
            expected,
        )


def test_release_checkpoint_deletes_only_its_own_files(spark):
    files_before = list_shared_files(spark, "rdd-*")
    first_df = scratch.checkpoint(spark.range(100).repartition(3))
    first_files = list_shared_files(spark, "rdd-*") - files_before
    second_df = scratch.checkpoint(first_df.distinct())
    scratch.release_checkpoint(first_df)
    assert first_files and not first_files & list_shared_files(spark, "rdd-*")
    assert second_df.count() == 100


def test_recommend_from_favourites_avoids_explode_and_join(spark, odd_site):
    inputs = Inputs(spark, odd_site)
    latest_df = jobs.get_latest_ratings(inputs.ratings)
    neighbours_df = vectors.find_nearest_movies(inputs.movie_vectors, 20)
    expected = collect_sorted_rows(
        jobs.recommend_from_favourites(latest_df, jobs.Neighbours.of(neighbours_df))
    )
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        recs_df = jobs.recommend_from_favourites(
            latest_df, jobs.Neighbours.of(neighbours_df)
        )
        assert (
            expected
            and "Generate" not in get_executed_plan(recs_df)
            and "Join" not in get_executed_plan(recs_df)
        )
        assert_same_rows(collect_sorted_rows(recs_df), expected)


@pytest.mark.parametrize("scale", [1e-60, 1.0, 1e60])
def test_single_precision_screen_keeps_scores_just_above_threshold(scale):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(300, 200))
    movies = rng.normal(size=(900, 200)) * scale
    scores = queries @ movies.T
    thresholds = np.nextafter(np.sort(scores, axis=1)[:, -5], -np.inf)
    candidates = dense._screen(
        queries,
        np.linalg.norm(queries, axis=1),
        thresholds,
        movies,
        most=6 * len(queries),
    )
    assert set(np.flatnonzero(scores > thresholds[:, None])) <= set(candidates)


def test_tile_queries_are_scanned_in_batches(spark):
    def count_queries(queries, movies, cut):
        ids = queries["id"].to_numpy()
        yield {
            "id": ids,
            "movie_id": np.full(len(ids), len(movies)),
            "rating": np.full(len(ids), float(len(ids))),
        }

    df = spark.range(1000).selectExpr("id", "array(1D) AS features", "0 AS tile")
    with settings(
        spark,
        {
            limits.TASK_BYTES.name: 1000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 70,
        },
    ):
        results = tiles.search_tiles(
            df, df, 1, Cutoff(1), count_queries, (), merge=False
        ).collect()
    assert sorted(row.id for row in results) == list(range(1000))
    assert all(
        num_movies == 1000 and batch_size <= 70
        for _, ((num_movies, batch_size),) in results
    )


def test_stream_reuses_large_model_side_table_across_batches(spark, odd_site, tmp_path):
    input_dir = str(tmp_path / "inbox")
    Inputs(spark, odd_site).ratings.repartition(2).write.parquet(input_dir)
    expected = collect_sorted_rows(jobs.stream_model_error(spark, input_dir, odd_site))
    with settings(spark, {**NO_BROADCAST_CONF, limits.MAX_FILES_PER_BATCH.name: 1}):
        files_before = list_shared_files(spark, "side-*")
        assert_same_rows(
            collect_sorted_rows(jobs.stream_model_error(spark, input_dir, odd_site)),
            expected,
        )
    assert len(list_shared_files(spark, "side-*") - files_before) == 1


@pytest.mark.parametrize(
    "cut", [Cutoff(1), Cutoff(5, 0.2, skip_self=True), Cutoff(400)], ids=str
)
def test_top_k_over_shards_preserves_tie_order(cut):
    features = np.random.default_rng(5).integers(-1, 2, (300, 3)).astype(float)
    table = pa.table({"id": range(300), "features": list(features)})
    shards = [table.take(np.arange(offset, 300, 4)) for offset in (2, 0, 3, 1)]
    actual = pa.Table.from_batches(
        tiles.build_top_k_over_shards(table, shards, cut, dense.scan_vectors)
    )
    assert actual == pa.Table.from_batches(
        tiles.build_ranked_lists(dense.scan_vectors(table, table, cut), cut)
    ).sort_by("id")


def assert_partitions_scale_with_ratings(spark, input_dir: str, job) -> None:
    with settings(spark, {limits.TASK_BYTES.name: 128}):
        num_partitions = limits.round_up_to_core_multiple(
            spark, Inputs(spark, input_dir).ratings.count()
        )
        assert f", {num_partitions}), REPARTITION_BY_NUM" in get_executed_plan(
            job(spark, input_dir)
        )


def test_genre_profile_partitions_scale_with_ratings(spark, odd_site):
    assert_partitions_scale_with_ratings(spark, odd_site, pages.user_genre_profiles)


def test_term_frequencies_avoid_grouping_by_review_and_term(spark, odd_site):
    plan_lines = get_executed_plan(
        reviews.review_term_frequencies(spark, odd_site)
    ).splitlines()
    assert not any(
        "Aggregate" in line and "review_id#" in line and "term#" in line
        for line in plan_lines
    )


def test_prefilter_keeps_only_top_k_candidates_per_window(spark):
    rows = [(1, movie, count) for movie, count in enumerate([9, 5, 5, 5, 4, 1, 1])] + [
        (2, 0, 1)
    ]
    counts_df = spark.createDataFrame(
        rows, "window_start int, movie_id long, count long"
    )
    assert collect_sorted_rows(trending._filter_top_k_candidates(counts_df, 2)) == [
        *rows[:4],
        rows[-1],
    ]


def test_ngrams_are_counted_with_single_shuffle(spark):
    runs_df = spark.createDataFrame(
        [(list("ababc"), [0, 1, 2, 3, 4])], "words array<string>, starts array<int>"
    )
    counts_df = new_words._count_ngrams(runs_df, 2, 3)
    assert get_executed_plan(counts_df).count("Exchange") == 1
    actual = {"".join(row.pieces): row.occurrences for row in counts_df.collect()}
    assert actual == {"ab": 2, "ba": 1, "bc": 1, "aba": 1, "bab": 1, "abc": 1}


def test_genre_report_partitions_scale_with_ratings(spark, odd_site):
    assert_partitions_scale_with_ratings(spark, odd_site, views.sql_genre_year_report)
