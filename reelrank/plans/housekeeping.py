"""Warehouse maintenance jobs: inspect tables, reload them and reclaim storage from retired versions."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, lit

from reelrank import tables
from reelrank.functions.fields import row_as_json
from reelrank.operators.quality import row_counts
from reelrank.plans.loading import load_dataset
from reelrank.plans.statistics import (
    PREVIEW_ROWS,
    STATISTICS_TABLES,
    statistics_refresh,
)
from reelrank.sources.warehouse import Warehouse
from reelrank.tables import Table

log = logging.getLogger(__name__)

RELOADED_TABLES = (*tables.CORE_TABLES, *STATISTICS_TABLES)
# Per-table overrides of PREVIEW_ROWS for the reload summary.
RELOAD_PREVIEWS = {
    tables.MOVIE: 15,
    tables.RATING: 5,
    tables.TAG: 5,
    tables.TOP_MOVIE_GENRES: 20,
}


def stored_tables(
    spark: SparkSession, source: str, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """List the tables in the ``source`` warehouse with their row counts, JSON previews and reclaimable storage."""
    warehouse = Warehouse(spark, source)
    existing_tables = [table for table in tables.ALL_TABLES if warehouse.exists(table)]
    if not existing_tables:
        raise FileNotFoundError(f"{source} holds no stored table")

    def describe_table(table: Table) -> DataFrame:
        return _summarize_table(warehouse, table, preview_rows).select(
            "table_name",
            "row_count",
            lit(warehouse.retired_bytes(table)).cast("long").alias("retired_bytes"),
            lit(warehouse.retired_folders(table))
            .cast("array<string>")
            .alias("retired_folders"),
            "preview",
        )

    return reduce(DataFrame.union, map(describe_table, existing_tables))


def reload_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload base tables and statistics from the CSV files in ``source``, and delete this run's retired data.

    This lets a long-lived session reload repeatedly without growing the warehouse. Data written by other runs
    is never deleted: it is reported as ``stale_bytes``, and :func:`stored_tables` lists its folders. Readers
    still using a deleted version will fail and must read the table again.

    Returns each table's ``replaced_rows``, current ``row_count``, ``stale_bytes`` and a JSON ``preview``.
    Logs the bytes freed and the duration of each stage.
    """
    warehouse = Warehouse(spark, target)
    previous_counts = dict(
        row_counts(
            {table: warehouse.read_or_empty(table) for table in RELOADED_TABLES}
        ).collect()
    )
    with _log_duration("load"):
        load_dataset(spark, source, warehouse.root)
    with _log_duration("refresh"):
        statistics_refresh(spark, warehouse.root, warehouse.root)
    with _log_duration("cleanup"):
        log.info("freed %d bytes", sum(map(warehouse.free_retired, RELOADED_TABLES)))

    def describe_table(table: Table) -> DataFrame:
        return _summarize_table(
            warehouse, table, RELOAD_PREVIEWS.get(table, PREVIEW_ROWS)
        ).select(
            "table_name",
            lit(previous_counts[table.name]).cast("long").alias("replaced_rows"),
            "row_count",
            lit(warehouse.retired_bytes(table)).cast("long").alias("stale_bytes"),
            "preview",
        )

    return reduce(DataFrame.union, map(describe_table, RELOADED_TABLES))


def _summarize_table(
    warehouse: Warehouse, table: Table, preview_rows: int
) -> DataFrame:
    df = warehouse.read(table)
    preview = (
        df.limit(preview_rows)
        .select(row_as_json().alias("row"))
        .agg(collect_list("row").alias("preview"))
    )
    return preview.withColumns(
        {"table_name": lit(table.name), "row_count": df.agg(count("*")).scalar()}
    )


@contextmanager
def _log_duration(stage: str) -> Iterator[None]:
    start = time.perf_counter()
    yield
    log.info("%s took %.1f s", stage, time.perf_counter() - start)
