"""Tests for alternating least squares (ALS) against a NumPy reference, MLlib and held-out ratings."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from reelrank.plans import retraining
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.sites import read_rows, read_valid_ratings, write_input_tables


def to_vectors_by_id(rows) -> brute_force.Vectors:
    return {row[0]: np.array(row[-1], dtype=float) for row in rows}


def read_initial_state(input_dir: str) -> tuple[list[tuple], brute_force.Vectors]:
    movie_vectors = to_vectors_by_id(read_rows(input_dir, "movie_vectors"))
    return [
        row for row in read_valid_ratings(input_dir) if row[1] in movie_vectors
    ], movie_vectors


def test_warm_start_with_new_vectors_into_existing_target_matches_fresh_run(
    spark, odd_site, tmp_path, target
):
    retraining.als_warm_start(spark, odd_site, target, iterations=1)
    halved_vectors = [
        (movie, [value / 2 for value in vector])
        for movie, vector in read_rows(odd_site, "movie_vectors")
    ]
    other_dir = write_input_tables(
        tmp_path / "other",
        ratings=read_rows(odd_site, "ratings"),
        movie_vectors=halved_vectors,
    )
    expected, _, _ = brute_force.run_als(*read_initial_state(other_dir), iterations=1)
    assert_same_rows(
        collect_sorted_rows(
            retraining.als_warm_start(spark, other_dir, target, iterations=1)
        ),
        expected,
    )


def split_exported_vectors(exported_rows: list) -> list[brute_force.Vectors]:
    return [
        to_vectors_by_id(row[1:] for row in exported_rows if row.kind == kind)
        for kind in ("user", "movie")
    ]
