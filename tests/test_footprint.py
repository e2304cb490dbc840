"""Tests that jobs on large tables limit their disk and task memory usage without changing results."""

import tracemalloc
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from reelrank import tables
from reelrank.operators.arrays import matrix_to_list_column
from reelrank.operators.search import approximate, dense, tiles
from reelrank.operators.search.cells import Cells
from reelrank.operators.search.shortlists import Cutoff
from reelrank.operators.side_tables import SideTables
from reelrank.plans import retraining
from reelrank.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.sites import settings
from tests.test_large_tables import (
    NO_BROADCAST_CONF,
    get_executed_plan,
    list_shared_files,
)


def get_plan_after_scoring(df) -> str:
    return get_executed_plan(df).partition("InArrow")[0]


def get_input_file_bytes(df) -> int:
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def test_duplicate_long_lists_add_little_storage(spark, target):
    entries_expr = "transform(sequence(1, 9001), n -> struct(pmod(xxhash64(n), 999983) AS movie_id, 1D AS rating))"
    recs_df = spark.range(8, numPartitions=1).selectExpr(
        "id AS movie_id", f"{entries_expr} AS recommendations"
    )
    warehouse = Warehouse(spark, target)
    one_row_bytes, eight_row_bytes = (
        get_input_file_bytes(warehouse.replace(tables.MOVIE_CONTENT_RECS, df))
        for df in (recs_df.limit(1), recs_df)
    )
    assert eight_row_bytes < 1.5 * one_row_bytes


def test_retraining_cleans_up_checkpoints_and_previous_iterations(
    spark, odd_site, target
):
    expected = collect_sorted_rows(
        retraining.als_warm_start(spark, odd_site, iterations=2)
    )
    files_before = list_shared_files(spark, "rdd-*")
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            collect_sorted_rows(
                retraining.als_warm_start(spark, odd_site, target, iterations=2)
            ),
            expected,
        )
    assert list_shared_files(spark, "rdd-*") <= files_before
    assert Warehouse(spark, target).retired_folders(tables.TRAINING_VECTOR) == []


@pytest.fixture
def side_tables():
    """Record the side tables written during a test."""
    written, original_write = [], SideTables.write
    with mock.patch.object(
        SideTables,
        "write",
        lambda *args: written.append(original_write(*args)) or written[-1],
    ):
        yield written


@pytest.fixture
def checkpoints_beside(spark):
    """Record, for each table written, how many of the test's checkpoints are on disk when the write starts."""
    files_before = list_shared_files(spark, "rdd-*")
    counts = {}
    original_replace = Warehouse.replace

    def counting_replace(warehouse, table, *args, **kwargs):
        counts[table] = len(list_shared_files(spark, "rdd-*") - files_before)
        return original_replace(warehouse, table, *args, **kwargs)

    with mock.patch.object(Warehouse, "replace", counting_replace):
        yield counts


def measure_peak_memory(func) -> tuple:
    """Call ``func`` and return its result and the peak bytes allocated by NumPy and Python."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_screen_scans_only_rows_with_score_above_threshold():
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(400, 8))
    movies = rng.normal(size=(900, 8))
    scores = queries @ movies.T
    thresholds = scores.max(axis=1) + np.where(np.arange(400) % 50, 1, -1e-3)
    with mock.patch.object(np, "flatnonzero", wraps=np.flatnonzero) as flatnonzero_spy:
        candidates = dense._screen(
            queries, np.linalg.norm(queries, axis=1), thresholds, movies, most=400
        )
    assert candidates.tolist() == np.flatnonzero(scores > thresholds[:, None]).tolist()
    assert (
        sum(call.args[0].size for call in flatnonzero_spy.call_args_list)
        < scores.size / 10
    )


def test_probing_cells_does_not_copy_tile_vectors():
    features = np.random.default_rng(6).normal(size=(20_000, 200))
    movies = pa.table(
        {"id": range(len(features)), "features": matrix_to_list_column(features)}
    )
    cells = Cells(features[:20], np.eye(200), None)
    candidates = approximate._scan_cells(
        movies.slice(0, 3), movies, Cutoff(1), cells, probes=2
    )
    (recs,), peak_bytes = measure_peak_memory(
        lambda: list(tiles.build_ranked_lists(candidates, Cutoff(1)))
    )
    assert [row["recommendations"][0]["movie_id"] for row in recs.to_pylist()] == [
        0,
        1,
        2,
    ]
    assert peak_bytes < features.nbytes / 2
