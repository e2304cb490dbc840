"""Array summation within a task and across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.operators.arrays import run_offsets

# Array elements per shuffled row. The chunks of one array are reduced by different tasks.
CHUNK_SIZE = 2048
CHUNK_SCHEMA = "start long, numbers binary"


def sum_over_partitions(
    df: DataFrame,
    compute_partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``compute_partial`` returns for each partition of ``df``.

    Executors reduce them chunk by chunk, so the driver collects only one array regardless of the partition count.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flat = compute_partial(batches).astype(np.float64).ravel()
        chunks = {
            start: flat[start : start + CHUNK_SIZE]
            for start in range(0, len(flat), CHUNK_SIZE)
        }
        yield _to_record_batch(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["numbers"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(chunk.as_py())
        yield _to_record_batch(totals)

    total = np.zeros(shape).ravel()
    for start, chunk in (
        df.mapInArrow(split_into_chunks, CHUNK_SCHEMA)
        .repartition("start")
        .mapInArrow(sum_chunks, CHUNK_SCHEMA)
        .collect()
    ):
        total[start : start + CHUNK_SIZE] = np.frombuffer(chunk)
    return total.reshape(shape)


def sum_by_label(matrix: np.ndarray, labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the rows of ``matrix`` by label, returning one row for each label in ``range(num_labels)``."""
    order = np.argsort(labels.astype(np.min_scalar_type(num_labels)), kind="stable")
    labels = labels[order]
    group_starts = run_offsets(labels)[:-1]
    sums = np.zeros((num_labels, matrix.shape[1]), matrix.dtype)
    sums[labels[group_starts]] = np.add.reduceat(
        matrix.take(order, axis=0), group_starts
    )
    return sums


def _to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"start": pa.array(list(chunks), pa.int64()), "numbers": packed}
    )
