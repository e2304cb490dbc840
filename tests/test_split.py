"""Tests that the random train/test split is complete, unbiased and deterministic."""

import math
from collections import Counter
from datetime import UTC, datetime

from reelrank.operators.matrix import random_split
from reelrank.sources.inputs import Inputs
from tests.comparison import collect_sorted_rows
from tests.sites import read_rows


def year_of(row: tuple) -> int | None:
    return None if row[3] is None else datetime.fromtimestamp(row[3], UTC).year


def assert_split_complete_and_stratified(
    split_rows: list[tuple], input_dir: str
) -> None:
    valid_rows = [row for row in read_rows(input_dir, "ratings") if None not in row[:3]]
    assert Counter(row[:4] for row in split_rows) == Counter(valid_rows)
    for key_fn in (
        lambda row: (),
        lambda row: row[1],
        lambda row: row[2],
        lambda row: row[:4],
        year_of,
    ):
        train_counts = Counter(key_fn(row) for row in split_rows if row[4] == "train")
        for group, size in Counter(map(key_fn, split_rows)).items():
            assert size < 400 or abs(
                train_counts[group] - 0.7 * size
            ) <= 2.5 * math.sqrt(size)


def test_split_depends_on_seed_but_not_partitioning(spark, odd_site):
    ratings_df = Inputs(spark, odd_site).ratings
    baseline = collect_sorted_rows(random_split(ratings_df))
    assert collect_sorted_rows(random_split(ratings_df.repartition(7))) == baseline
    assert collect_sorted_rows(random_split(ratings_df, seed=1)) != baseline
