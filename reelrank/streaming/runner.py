"""Write streams to warehouse tables with exactly-once semantics across restarts.

Spark replays the unfinished micro-batch after a restart. Every write commits the batch ID together
with its data, so each table can independently skip a batch it has already committed.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelrank.limits import MAX_FILES_PER_BATCH, MAX_PARTITIONS
from reelrank.session import is_single_machine
from reelrank.sources.warehouse import Markers, Warehouse
from reelrank.tables import Table

STREAM_SETTINGS = {
    # Each stream runs in its own session; artifact isolation would make it recompile all code and start new workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Without a watermark state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ForeignTableError(RuntimeError):
    """Raised when a stream, whose state covers only its own input files, would overwrite another job's data."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of ``stream``. Writes are idempotent: tables that already committed the batch are skipped."""

    rows: DataFrame
    number: int
    stream: str
    warehouse: Warehouse

    @property
    def marks(self) -> Markers:
        return {self.stream: self.number}

    def is_new_for(self, table: Table) -> bool:
        return self.warehouse.version(table).marks.get(self.stream, -1) < self.number

    def append(self, table: Table, rows: DataFrame) -> None:
        if self.is_new_for(table):
            self.warehouse.append(table, rows, self.marks)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        self._require_own(table)
        if self.is_new_for(table):
            self.warehouse.upsert(table, rows, self.marks)

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._require_own(table)
        if self.is_new_for(table):
            self.warehouse.replace(table, rows, self.marks)

    def _require_own(self, table: Table) -> None:
        version = self.warehouse.version(table)
        if version.number and self.stream not in version.marks:
            raise ForeignTableError(
                f"another job wrote {table.name} in {self.warehouse.root}; choose another target"
            )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits files per trigger, so batches stay bounded regardless of the backlog."""
    return spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH.of(spark))


def read_parquet_stream(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with the table's schema."""
    return (
        create_file_stream_reader(spark)
        .schema(table.schema)
        .parquet(input_dir, recursiveFileLookup=True)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows across all micro-batches. A map-side pass before the shuffle prevents skew from duplicates."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates()


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
) -> None:
    """Run the stream in update mode, calling ``write_batch`` for each non-empty micro-batch.

    Returns once the available files are processed, or keeps polling for new ones if ``trigger_interval`` is set.
    """
    spark = stream_df.sparkSession

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = (
            f"{name}:{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        # Coalescing drops the sort order a batch inherits from its aggregation, which the cache cannot resolve.
        rows = rows.coalesce(MAX_PARTITIONS).persist()
        try:
            # The count also forces the state store to update when every table has already committed this batch.
            if rows.count():
                write_batch(MicroBatch(rows, batch_id, stream_id, warehouse))
        finally:
            rows.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_defaults(spark, _default_settings(spark)):
        query = writer.option(
            "checkpointLocation", warehouse.folder.child("streams", name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _default_settings(spark: SparkSession) -> dict[str, str]:
    """Return the stream defaults. Stateful partitions are never coalesced, so a single machine gets one per core."""
    if is_single_machine(spark):
        return {
            **STREAM_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return STREAM_SETTINGS


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set. A stream copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
