"""Tests for streaming jobs across several micro-batches, including restart after a mid-batch failure. All data is synthetic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from reelrank import limits, tables
from reelrank.plans import scoring_sql, statistics, statistics_sql
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming import jobs
from tests import brute_force
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.sites import (
    read_rows,
    settings,
    stopped_before_publishing,
    write_csv,
    write_input_tables,
    write_table,
)


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with settings(spark, {limits.MAX_FILES_PER_BATCH.name: 1}):
        yield


@pytest.fixture
def interrupted(spark, odd_site, tmp_path, target):
    """Return a runner that starts a job on two files, fails it while writing the second, adds a third and restarts it."""

    def run(job, table, source_table="ratings"):
        rows = read_rows(odd_site, source_table)
        landing_dir = tmp_path / "inbox"
        for part in (0, 1):
            write_table(landing_dir / f"{part}.parquet", source_table, rows[part::3])
        with stopped_before_publishing(table.name, skip=1):
            job(spark, str(landing_dir), target=target)
        assert Warehouse(spark, target).read(table).count() > 0
        write_table(landing_dir / "2.parquet", source_table, rows[2::3])
        return job(spark, str(landing_dir), target=target)

    return run


def to_utc_date(ts: int) -> date:
    return date(1970, 1, 1) + timedelta(days=ts // 86_400)


def to_year_month(ts: int) -> int:
    return to_utc_date(ts).year * 100 + to_utc_date(ts).month


def read_stored_vectors(input_dir: str) -> list[dict]:
    return [
        {entity_id: np.array(v) for entity_id, v in read_rows(input_dir, name)}
        for name in ("user_vectors", "movie_vectors")
    ]


def test_counts_and_means_are_correct_after_restart(interrupted, odd_site):
    result_df = interrupted(
        partial(jobs.stream_top_hot_movies, source=odd_site), tables.TOP_HOT_MOVIE
    )
    assert_matches_sql(
        result_df, connect_duckdb(odd_site), statistics_sql.TOP_HOT_MOVIES
    )


def test_monthly_counts_are_correct_after_restart(interrupted, odd_site):
    rows = read_rows(odd_site, "ratings")
    counts = Counter(
        (movie_id, to_year_month(ts))
        for _, movie_id, _, ts in rows
        if None not in (movie_id, ts)
    )
    result_df = interrupted(jobs.stream_hot_movies_month, tables.HOT_MOVIE_MONTH)
    assert_same_rows(
        collect_sorted_rows(result_df), [(*key, count) for key, count in counts.items()]
    )


def test_latest_ratings_are_correct_after_restart(interrupted, odd_site):
    rows_by_key = defaultdict(list)
    for row in read_rows(odd_site, "ratings"):
        if None not in row[:3]:
            rows_by_key[row[:2]].append(row)
    expected = [
        (*max(rows, key=lambda r: (r[3] is not None, r[3] or 0, r[2])), len(rows))
        for rows in rows_by_key.values()
    ]
    assert_same_rows(
        collect_sorted_rows(
            interrupted(jobs.stream_latest_ratings, tables.LATEST_RATING)
        ),
        expected,
    )


def test_weekly_trending_movies_are_correct_after_restart(
    spark, interrupted, odd_site, target
):
    counts_by_week = defaultdict(Counter)
    for _, movie_id, _, ts in set(read_rows(odd_site, "ratings")):
        if None not in (movie_id, ts):
            for days_back in range(7):
                counts_by_week[to_utc_date(ts) - timedelta(days=days_back)][
                    movie_id
                ] += 1
    expected = [
        (week, pos, movie_id, int(count))
        for week, pos, movie_id, count in brute_force.build_top_k_lists(
            counts_by_week, 10, 0
        )
    ]
    assert_same_rows(
        collect_sorted_rows(
            interrupted(jobs.stream_trending_movies, tables.TRENDING_MOVIE)
        ),
        expected,
    )
    expected_counts = [
        (week, movie_id, count)
        for week, counts in counts_by_week.items()
        for movie_id, count in counts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(Warehouse(spark, target).read(tables.WEEK_COUNT)),
        expected_counts,
    )


def test_monthly_rmse_is_correct_after_restart(interrupted, odd_site):
    user_vectors, movie_vectors = read_stored_vectors(odd_site)
    counts = Counter()
    squared_errors = defaultdict(list)
    for user_id, movie_id, rating, ts in (
        row for row in read_rows(odd_site, "ratings") if None not in row
    ):
        counts[to_year_month(ts)] += 1
        if user_id in user_vectors and movie_id in movie_vectors:
            squared_errors[to_year_month(ts)].append(
                (rating - user_vectors[user_id] @ movie_vectors[movie_id]) ** 2
            )
    expected = [
        (
            month,
            count,
            len(squared_errors[month]),
            (
                float(np.sqrt(np.mean(squared_errors[month])))
                if squared_errors[month]
                else None
            ),
        )
        for month, count in counts.items()
    ]
    result_df = interrupted(
        partial(jobs.stream_model_error, source=odd_site), tables.MODEL_ERROR
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_each_request_is_processed_exactly_once(interrupted, odd_site):
    user_vectors, movie_vectors = read_stored_vectors(odd_site)
    requests = {
        row[0]: row[1:3]
        for row in read_rows(odd_site, "page_requests")
        if row[1] in user_vectors
    }
    scores = {
        request_id: {
            movie_id: user_vectors[user_id] @ vector
            for movie_id, vector in movie_vectors.items()
            if movie_id != page_movie_id
        }
        for request_id, (user_id, page_movie_id) in requests.items()
    }
    expected = [
        (request_id, requests[request_id][0], *rest)
        for request_id, *rest in brute_force.build_top_k_lists(scores, 20, 0.0)
    ]
    result_df = interrupted(
        partial(jobs.stream_request_recs, source=odd_site),
        tables.REQUEST_ANSWER,
        "page_requests",
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_neighbour_recs_are_correct_after_restart(interrupted, odd_site):
    result_df = interrupted(
        partial(jobs.stream_neighbour_recs, source=odd_site), tables.NEIGHBOUR_RECS
    )
    assert (
        assert_matches_sql(
            result_df, connect_duckdb(odd_site), scoring_sql.NEAR_FAVOURITES
        )
        > 0
    )


def test_neighbour_recs_are_deleted_when_only_favourite_is_downrated(
    spark, tmp_path, target
):
    input_dir = write_input_tables(
        tmp_path, movie_vectors=[(1, [1.0, 0.0]), (2, [3.0, 4.0])]
    )
    landing_dir = tmp_path / "inbox"
    for ts, (rating, expected) in enumerate([(5.0, [(9, 1, 2, 0.6, 1)]), (1.0, [])]):
        write_table(landing_dir / f"{ts}.parquet", "ratings", [(9, 1, rating, ts)])
        assert_same_rows(
            collect_sorted_rows(
                jobs.stream_neighbour_recs(spark, str(landing_dir), input_dir, target)
            ),
            expected,
        )


def test_ingest_does_not_duplicate_partially_committed_batch(spark, tmp_path, target):
    landing_dir = tmp_path / "inbox"
    write_csv(landing_dir / "a.csv", ["1,7,4.5,10", "1,7,4.5,10", "1,7,NaN,10", ""])
    with stopped_before_publishing("RecordQuarantine"):
        jobs.stream_ratings_ingest(spark, str(landing_dir), target)
    write_csv(landing_dir / "b.csv", ['"2","7","10","0",web', "2,7"])
    stored_df = jobs.stream_ratings_ingest(spark, str(landing_dir), target)
    assert collect_sorted_rows(stored_df) == [
        (1, 7, 4.5, 10),
        (1, 7, 4.5, 10),
        (2, 7, 10.0, 0),
    ]
    quarantined_rows = collect_sorted_rows(
        Warehouse(spark, target).read(tables.RECORD_QUARANTINE)
    )
    assert [
        (Path(file_path).name, *fields) for file_path, *fields in quarantined_rows
    ] == [
        ("a.csv", "1", "7", "NaN", "10"),
        ("b.csv", "2", "7", None, None),
    ]


def test_stream_fails_instead_of_overwriting_batch_job_totals(
    spark, odd_site, tmp_path, target
):
    rows_before = collect_sorted_rows(
        statistics.top_hot_movies(spark, odd_site, target)
    )
    write_table(tmp_path / "inbox" / "0.parquet", "ratings", [(1, 7, 5.0, 0)])
    with pytest.raises(StreamingQueryException, match="another job wrote TopHotMovie"):
        jobs.stream_top_hot_movies(spark, str(tmp_path / "inbox"), odd_site, target)
    assert (
        collect_sorted_rows(Warehouse(spark, target).read(tables.TOP_HOT_MOVIE))
        == rows_before
    )


def test_empty_landing_dir_produces_empty_table(spark, tmp_path):
    assert jobs.stream_trending_movies(spark, str(tmp_path)).count() == 0
