"""Tests for summing arrays within a partition and across partitions."""

import numpy as np

from reelrank.operators.sums import CHUNK_SIZE, sum_by_label, sum_over_partitions


def test_labels_without_rows_sum_to_zero():
    assert sum_by_label(
        np.array([[1.0], [2.0], [4.0]]), np.array([2, 0, 2]), 4
    ).tolist() == [[2], [0], [5], [0]]


def test_multi_chunk_array_is_summed_across_partitions(spark):
    values = np.arange(3.0 * (CHUNK_SIZE + 1)).reshape(3, -1)
    total = sum_over_partitions(
        spark.range(10, numPartitions=4),
        lambda batches: values * sum(map(len, batches)),
        values.shape,
    )
    np.testing.assert_array_equal(total, 10 * values)
