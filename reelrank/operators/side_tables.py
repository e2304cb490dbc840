"""Side inputs too large to broadcast, stored as Arrow files in the shared folder for tasks to look up by id.

A join would copy a large value, such as a vector, for every row or block that needs it. A side table is written
once, and each task memory-maps one file at a time and reads only the rows it needs. This requires the shared
folder to be mounted on all nodes; otherwise jobs fall back to a join.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from reelrank.limits import (
    BROADCAST_BYTES,
    TASK_BYTES,
    round_up_to_core_multiple,
    pieces,
)
from reelrank.operators.arrays import (
    coalesce_batches,
    groups,
    column_to_numpy,
    find_in_sorted,
)
from reelrank.operators.partitioning import hash_bucket, repartition_by_index
from reelrank.sources.files import Folder
from reelrank.sources.scratch import (
    checkpoint,
    free_shuffle_files,
    new_scratch_path,
    release_checkpoint,
    get_shared_folder,
)

# Files are sized so that this many fit in a task's memory.
FILES_PER_TASK = 8


def should_use_side_table(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether ``size_bytes`` exceeds the broadcast limit and the shared folder is mounted."""
    return (
        size_bytes > BROADCAST_BYTES.of(spark)
        and Folder(spark.sparkContext, get_shared_folder(spark)).mount is not None
    )


def bucket_count(spark: SparkSession, size_bytes: float) -> int:
    """Return the number of buckets that splits ``size_bytes`` into about one file per bucket."""
    return round_up_to_core_multiple(
        spark, pieces(size_bytes * FILES_PER_TASK, TASK_BYTES.of(spark))
    )


def partition_by_bucket(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Add a ``bucket`` column by hashing ``id``, and repartition to one partition per bucket."""
    return repartition_by_index(
        rows.withColumn("bucket", hash_bucket(num_buckets, "id")), "bucket", num_buckets
    )


def partition_by_range(rows: DataFrame, num_buckets: int, key: Column) -> DataFrame:
    """Range-partition into balanced buckets by ascending ``key``, for tables that are scanned rather than looked up by id."""
    partitioned = rows.withColumn("bucket", key).repartitionByRange(
        num_buckets, "bucket", "id"
    )
    return partitioned.withColumn("bucket", spark_partition_id())


@dataclass(frozen=True)
class SideTable:
    """A side table's file paths by bucket. Each file is sorted by ``id``."""

    files: dict[int, list[str]]

    def parts(self) -> Iterator[pa.Table]:
        """Yield each file as an Arrow table, in bucket order."""
        return (
            _read_memory_mapped(path)
            for bucket in sorted(self.files)
            for path in self.files[bucket]
        )

    def find(
        self, ids: np.ndarray, buckets: np.ndarray, column: str
    ) -> Iterator[tuple[np.ndarray, pa.ChunkedArray]]:
        """Yield, for each file with matches, the positions of the matched ``ids`` and their ``column`` values."""
        for bucket, positions in groups(buckets):
            for part in map(_read_memory_mapped, self.files.get(bucket, ())):
                matched, row_indices = find_in_sorted(
                    column_to_numpy(part["id"]), ids[positions]
                )
                if len(matched):
                    yield positions[matched], part[column].take(row_indices)

    def values(
        self, ids: np.ndarray, buckets: np.ndarray, column: str
    ) -> tuple[np.ndarray, pa.Array | None]:
        """Return the results of :meth:`find` concatenated over all files. The values are ``None`` if no id matches."""
        matches = list(self.find(ids, buckets, column))
        if not matches:
            return np.empty(0, np.int64), None
        values = pa.concat_arrays(
            [chunk for _, part in matches for chunk in part.chunks]
        )
        return np.concatenate([positions for positions, _ in matches]), values


class SideTables:
    """Writes side tables, which persist until the ``with`` block exits or, without one, until the application ends."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark.sparkContext, new_scratch_path(spark, "side"))
        self._written: list[str] = []
        self._checkpoints: list[DataFrame] = []

    def __enter__(self) -> "SideTables":
        return self

    def __exit__(self, *_) -> None:
        self._keep_newest(0)

    def write(self, rows: DataFrame) -> SideTable:
        """Write rows that have a ``bucket`` and an ``id`` unique within it. Each partition should hold few buckets."""
        self._written.append(f"tables/{self._folder.make_own('tables')}")
        table_dir = f"{self._folder.mount}/{self._written[-1]}"
        file_bytes = TASK_BYTES.of(rows.sparkSession) / FILES_PER_TASK

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in coalesce_batches(batches, file_bytes):
                for bucket, row_indices in groups(column_to_numpy(table["bucket"])):
                    part = table.drop_columns("bucket").take(
                        row_indices[
                            np.argsort(column_to_numpy(table["id"])[row_indices])
                        ]
                    )
                    # File names are unique per task attempt, so output from a failed attempt is never read.
                    path = f"{table_dir}/{uuid.uuid4().hex}.arrow"
                    with pa.OSFile(path, "wb") as file, pa.ipc.new_file(
                        file, part.schema
                    ) as writer:
                        writer.write_table(part.combine_chunks())
                    yield pa.record_batch({"bucket": [int(bucket)], "path": [path]})

        files = defaultdict(list)
        manifest = rows.mapInArrow(write_partition, "bucket bigint, path string")
        for bucket, path in manifest.collect():
            files[bucket].append(path)
        free_shuffle_files(manifest)
        return SideTable(dict(files))

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``. The checkpoint is released together with the tables written before it."""
        self._checkpoints.append(checkpoint(rows))
        return self._checkpoints[-1]

    def replace(self, rows: DataFrame) -> SideTable:
        """Write a new table and only then delete the earlier ones, since ``rows`` may be computed from them."""
        table = self.write(rows)
        self._keep_newest(1)
        return table

    def _keep_newest(self, num_tables: int) -> None:
        while len(self._written) > num_tables:
            self._folder.remove_own(self._written.pop(0))
        while self._checkpoints:
            release_checkpoint(self._checkpoints.pop())


def _read_memory_mapped(path: str) -> pa.Table:
    with pa.memory_map(path) as file:
        return pa.ipc.open_file(file).read_all()
