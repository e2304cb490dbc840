"""Ledger of processed files for exactly-once ingestion into a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from reelrank.sources.warehouse import Markers, Warehouse
from reelrank.tables import Table

_DELIVERY_MARKER_KEY = "deliveries"


@dataclass(frozen=True)
class FileClaim:
    """The ``lines`` of the unprocessed files, and the ``marks`` to commit with the resulting table write."""

    lines: DataFrame
    marks: Markers


def claim_new_files(
    warehouse: Warehouse, table: Table, lines_df: DataFrame
) -> FileClaim | None:
    """Record unprocessed files in the table's ledger under the next delivery number; return None if there are none.

    A ledger entry is committed only once the table's marker reaches its delivery number, so a job that fails
    between the two writes claims the files again on retry. Files are identified by name and content hash, so
    file names can be reused. Replacing the table resets the history.
    """
    ledger_table = Table(
        f"{table.name}File", "file_name string, digest bigint, delivery int"
    )
    delivery_number = warehouse.version(table).marks.get(_DELIVERY_MARKER_KEY, 0) + 1
    processed_files_df = warehouse.read_or_empty(ledger_table).filter(
        col("delivery") < delivery_number
    )
    incoming_files_df = lines_df.groupBy("file_name").agg(
        bit_xor(xxhash64("line_no", "line")).alias("digest")
    )
    new_files_df = incoming_files_df.join(
        processed_files_df, ["file_name", "digest"], "left_anti"
    ).withColumn("delivery", lit(delivery_number))
    claimed_files_df = warehouse.replace(
        ledger_table, processed_files_df.union(new_files_df)
    ).filter(col("delivery") == delivery_number)
    if claimed_files_df.isEmpty():
        return None
    return FileClaim(
        lines_df.join(claimed_files_df, "file_name", "left_semi"),
        {_DELIVERY_MARKER_KEY: delivery_number},
    )
