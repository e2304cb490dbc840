"""Daily incremental update: merge a CSV delivery into the base tables and refresh the statistics."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelrank import tables
from reelrank.operators import merging
from reelrank.plans.loading import check_lines, landed_lines
from reelrank.plans.rebuild import run_stage
from reelrank.plans.statistics import STATISTICS_TABLES, statistics_refresh
from reelrank.session import run_concurrently
from reelrank.sources import delivery
from reelrank.sources.inputs import Inputs
from reelrank.sources.scratch import materialize
from reelrank.sources.warehouse import Warehouse
from reelrank.tables import Table


def delivery_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Validate a delivery, merge its valid records into Movie, Rating and Tag, and refresh the statistics.

    Reads the CSV files in ``folder`` if given, otherwise the raw lines landed in ``source``. Base tables missing
    from ``target`` are first initialized from ``source``. Movies are upserted using the latest record per id;
    ratings and tags are appended unless an identical row exists. The job is therefore idempotent and safe to
    rerun. Returns, per table, the row counts before and after this run, the number of new or changed rows,
    and the number of rejected lines.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    if folder is None:
        lines_by_kind = landed_lines(spark, source)
    else:
        lines_by_kind = {
            kind: delivery.read_lines(spark, folder, kind)
            for kind in delivery.kinds_in(spark, folder)
        }
    warehouse.replace_all(
        {
            table: inputs.read(table)
            for table in tables.CORE_TABLES
            if not warehouse.exists(table)
        }
    )
    _refresh_statistics(warehouse)
    before_dfs = {
        table: warehouse.read(table)
        for table in (*tables.CORE_TABLES, *STATISTICS_TABLES)
    }

    validated_dfs = {
        kind.table: df for kind, df in check_lines(warehouse, lines_by_kind).items()
    }
    merge_actions = [
        partial(_merge_accepted, warehouse, table, df.filter("reason IS NULL"))
        for table, df in validated_dfs.items()
    ]
    changed_dfs = dict(
        zip(validated_dfs, run_concurrently(spark, *merge_actions), strict=True)
    )
    _refresh_statistics(warehouse)
    changed_dfs |= {
        table: merging.detect_changed_statistics(
            before_dfs[table], warehouse.read(table)
        )
        for table in STATISTICS_TABLES
    }

    def build_report_row(table: Table) -> DataFrame:
        dfs_by_metric = {
            "rows_before": before_dfs[table],
            "rows_after": warehouse.read(table),
            "changed_rows": changed_dfs.get(table, spark.range(0)),
            "rejected_lines": (
                validated_dfs[table].filter("reason IS NOT NULL")
                if table in validated_dfs
                else spark.range(0)
            ),
        }
        count_columns = (
            df.agg(count("*")).scalar().alias(name)
            for name, df in dfs_by_metric.items()
        )
        return spark.range(1, numPartitions=1).select(
            lit(table.name).alias("table_name"), *count_columns
        )

    return reduce(DataFrame.union, map(build_report_row, before_dfs))


def _merge_accepted(
    warehouse: Warehouse, table: Table, accepted: DataFrame
) -> DataFrame:
    """Merge the accepted records into ``table`` and return the new or changed rows."""
    if table is tables.MOVIE:
        movies_df = Inputs(warehouse.spark, warehouse.root).movies
        changes_df = merging.detect_movie_changes(
            movies_df, merging.get_latest_movies(accepted)
        )
        write_changes = warehouse.upsert
    else:
        changes_df = merging.find_new_records(
            warehouse.read(table), table.conform(accepted)
        )
        write_changes = warehouse.append
    changes_df = materialize(changes_df)
    if not changes_df.isEmpty():
        write_changes(table, changes_df)
    return changes_df


def _refresh_statistics(warehouse: Warehouse) -> None:
    """Rebuild the statistics unless they were built from the current versions of Movie and Rating."""
    input_versions = ",".join(
        f"{table.name}@{warehouse.version(table).number}"
        for table in (tables.MOVIE, tables.RATING)
    )
    refresh = partial(
        statistics_refresh, warehouse.spark, warehouse.root, warehouse.root
    )
    run_stage(warehouse, input_versions, STATISTICS_TABLES, refresh)
