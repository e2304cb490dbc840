"""Versioned Parquet tables under one root directory, with atomic commits.

A write stores its rows in a new data folder, then commits a numbered JSON manifest that lists the
table's folders. Readers see the previous version until the manifest exists, so a job can safely be
stopped at any time. The manifest also stores the writer's progress markers (``marks``, such as the
last committed batch ID), which tell jobs where to resume after a restart. Writes never overwrite or
delete files, and each table supports one writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number, spark_partition_id

from reelrank.session import run_concurrently
from reelrank.sources.files import Folder
from reelrank.sources.scratch import new_scratch_path
from reelrank.tables import Table

# Maximum number of append folders, or upsert folders, before the most recent ones are compacted into one.
MAX_FOLDERS = 8
# Readers decode thousands of rows at once, or a whole row group if smaller, so large rows need small row groups.
# One plain-encoded page per column lets a row group's arrays compress together, which dictionary encoding would prevent.
LONG_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

Markers = Mapping[str, Any]


@dataclass
class TableVersion:
    """A table snapshot: the ``base`` folders, with the upserts in ``changes`` applied by key, oldest first.

    ``replaced`` maps each folder and column to the values whose rows were superseded by a later write.
    """

    number: int = 0
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    replaced: dict[str, dict[str, list]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """Reads and writes tables under ``root``, by default a temporary directory that lasts as long as the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark.sparkContext, root or new_scratch_path(spark, "warehouse")
        )

    @property
    def root(self) -> str:
        return self.folder.uri

    def exists(self, table: Table) -> bool:
        return self.folder.exists(_version_file_path(table, 1))

    def version(self, table: Table) -> TableVersion:
        """Return the latest version (0 if none), using exponential search because streams commit too many to list."""
        latest, step = 0, 1
        while step:
            if self.folder.exists(_version_file_path(table, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return (
            TableVersion(
                **json.loads(self.folder.read_text(_version_file_path(table, latest)))
            )
            if latest
            else TableVersion()
        )

    def read(self, table: Table, by: str | None = None) -> DataFrame:
        """Read the current snapshot from the layout sorted on column ``by``. Later writes do not affect the result."""
        version = self.version(table)
        if not version.number:
            raise FileNotFoundError(f"{self.root} has no table {table.name}")
        return self._rows(table, version, by)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        if self.exists(table):
            return self.read(table)
        return self.spark.createDataFrame([], table.schema).limit(0)

    def lookup(self, table: Table, column: str, values: Sequence) -> DataFrame:
        """Return the rows matching a few ``values``, using the layout sorted on ``column`` for data skipping."""
        return self.read(table, by=column).filter(col(column).isin(list(values)))

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        marks: Markers | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, discard earlier markers, and return the new snapshot.

        Set ``in_order`` to skip the sort for the table's first layout when the rows are already in that order.
        """
        version = TableVersion(
            self.version(table).number, base=[self._write(table, rows, in_order)]
        )
        self._publish(table, version, marks)
        return self._rows(table, version)

    def replace_all(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Overwrite several tables concurrently. Commits are atomic per table, not across tables."""
        writes = [
            partial(self.replace, table, df) for table, df in dfs_by_table.items()
        ]
        return dict(
            zip(dfs_by_table, run_concurrently(self.spark, *writes), strict=True)
        )

    def append(
        self, table: Table, rows: DataFrame, marks: Markers | None = None
    ) -> None:
        """Append ``rows`` to the table."""
        version = self.version(table)
        version.base.append(self._write(table, rows))
        self._compact(table, version)
        self._publish(table, version, marks)

    def upsert(
        self, table: Table, rows: DataFrame, marks: Markers | None = None
    ) -> None:
        """Insert or update one row per key. Only ``rows`` are written; they are merged on read."""
        if not table.key:
            raise ValueError(f"table {table.name} has no key to upsert by")
        version = self.version(table)
        (version.changes if version.base else version.base).append(
            self._write(table, rows)
        )
        self._compact(table, version)
        self._publish(table, version, marks)

    def replace_where(
        self,
        table: Table,
        column: str,
        values: Sequence,
        rows: DataFrame,
        marks: Markers | None = None,
    ) -> None:
        """Replace the rows whose ``column`` is in ``values`` with ``rows``, without rewriting other rows."""
        version = self.version(table)
        for folder_name in version.base + version.changes:
            replaced = version.replaced.setdefault(folder_name, {})
            replaced[column] = sorted({*replaced.get(column, ()), *values})
        version.base.append(self._write(table, rows))
        self._compact(table, version)
        self._publish(table, version, marks)

    def mark(self, table: Table, marks: Markers) -> None:
        """Commit progress markers without changing the table's data."""
        self._publish(table, self.version(table), marks)

    def retired_folders(self, table: Table) -> list[str]:
        """List data folders not referenced by the latest version, for the deployment's retention policy to clean up."""
        return [
            self.folder.child(table.name, "data", name) for name in self._retired(table)
        ]

    def retired_bytes(self, table: Table) -> int:
        """Return the total size of the unreferenced data folders."""
        return sum(self._sizes(table, self._retired(table)))

    def free_retired(self, table: Table) -> int:
        """Delete unreferenced folders written by this process and return the bytes freed. Counts as a table write.

        The latest version is not modified, so it stays readable if the cleanup is interrupted.
        """
        owned_folders = [
            name
            for name in self._retired(table)
            if self.folder.is_own(f"{table.name}/data/{name}")
        ]
        freed_bytes = sum(self._sizes(table, owned_folders))
        for name in owned_folders:
            self.folder.remove_own(f"{table.name}/data/{name}")
        return freed_bytes

    def _retired(self, table: Table) -> list[str]:
        version = self.version(table)
        return sorted(
            set(self.folder.names(f"{table.name}/data/*"))
            - {*version.base, *version.changes}
        )

    def _publish(
        self, table: Table, version: TableVersion, marks: Markers | None
    ) -> None:
        version.number += 1
        version.marks.update(marks or {})
        self.folder.publish_text(
            _version_file_path(table, version.number), json.dumps(asdict(version))
        )

    def _write(self, table: Table, rows: DataFrame, in_order: bool = False) -> str:
        rows = table.conform(rows)
        options = LONG_ROW_OPTIONS if table.long_rows else {}
        folder_name = self.folder.make_own(f"{table.name}/data")
        for by, sort_order in _layouts_by_name(table).items():
            path = self._data_path(table, folder_name, by)
            (rows if in_order else _sort_globally(rows, sort_order)).write.options(
                **options
            ).parquet(path)
            rows = self.spark.read.schema(table.schema).parquet(path)
            in_order = False
        return folder_name

    def _compact(self, table: Table, version: TableVersion) -> None:
        """Compact folders to limit their number. Changes are merged into the base only once they reach half its size."""
        if len(version.changes) > MAX_FOLDERS:
            sizes = self._sizes(table, version.changes)
            if 2 * sum(sizes) < sum(self._sizes(table, version.base)):
                tail = _select_folders_to_compact(sizes)
                version.changes[tail] = [
                    self._write(
                        table, self._changed_rows(table, version, version.changes[tail])
                    )
                ]
            else:
                version.base, version.changes = [
                    self._write(table, self._rows(table, version))
                ], []
        if len(version.base) > MAX_FOLDERS:
            tail = _select_folders_to_compact(self._sizes(table, version.base))
            version.base[tail] = [
                self._write(table, self._base_rows(table, version, version.base[tail]))
            ]
        active_folders = {*version.base, *version.changes}
        version.replaced = {
            name: values
            for name, values in version.replaced.items()
            if name in active_folders
        }

    def _sizes(self, table: Table, folders: list[str]) -> list[int]:
        return [self.folder.size(f"{table.name}/data/{name}") for name in folders]

    def _rows(
        self, table: Table, version: TableVersion, by: str | None = None
    ) -> DataFrame:
        base_df = self._base_rows(table, version, version.base, by)
        if not version.changes:
            return base_df
        changes_df = self._changed_rows(table, version, version.changes, by)
        changed_keys = changes_df.select(
            *(col(name).alias(f"changed_{name}") for name in table.key)
        )
        join_condition = [
            col(name).eqNullSafe(col(f"changed_{name}")) for name in table.key
        ]
        return base_df.join(changed_keys, join_condition, "left_anti").union(changes_df)

    def _base_rows(
        self,
        table: Table,
        version: TableVersion,
        folders: list[str],
        by: str | None = None,
    ) -> DataFrame:
        unfiltered_folders = [name for name in folders if name not in version.replaced]
        scan_groups = [
            unfiltered_folders,
            *([name] for name in folders if name in version.replaced),
        ]
        return reduce(
            DataFrame.union,
            (self._scan(table, version, group, by) for group in scan_groups if group),
        )

    def _changed_rows(
        self,
        table: Table,
        version: TableVersion,
        folders: list[str],
        by: str | None = None,
    ) -> DataFrame:
        scans = [self._scan(table, version, [name], by) for name in folders]
        if len(scans) == 1:
            return scans[0]
        changes_df = reduce(
            DataFrame.union,
            (scan.withColumn("change", lit(i)) for i, scan in enumerate(scans)),
        )
        recency_rank = row_number().over(
            Window.partitionBy(*table.key).orderBy(desc("change"))
        )
        return (
            changes_df.withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("change", "age")
        )

    def _scan(
        self, table: Table, version: TableVersion, folders: list[str], by: str | None
    ) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(
            *(self._data_path(table, name, by) for name in folders)
        )
        for column, values in version.replaced.get(folders[0], {}).items():
            df = df.filter(col(column).isNull() | ~col(column).isin(values))
        return df

    def _data_path(self, table: Table, folder_name: str, by: str | None) -> str:
        layouts = _layouts_by_name(table)
        if by is not None and by not in layouts:
            raise ValueError(f"table {table.name} is not stored in the order of {by}")
        return self.folder.child(
            table.name, "data", folder_name, by or next(iter(layouts))
        )


def sort_columns(sort_order: Sequence[str]) -> list[Column]:
    """Convert an entry of ``Table.layouts`` to sort expressions."""
    return [
        desc(name[1:]) if name.startswith("-") else asc(name) for name in sort_order
    ]


def _select_folders_to_compact(sizes: list[int]) -> slice:
    """Select the newest folders (at least two), stopping at one larger than their total to limit write amplification."""
    start = len(sizes) - 2
    while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return slice(start, None)


def _layouts_by_name(table: Table) -> dict[str, Sequence[str]]:
    return {sort_order[0].lstrip("-"): sort_order for sort_order in table.layouts} or {
        "rows": ()
    }


def _sort_globally(rows: DataFrame, sort_order: Sequence[str]) -> DataFrame:
    """Sort globally, breaking ties by source partition ID so that a hot key can span multiple files."""
    if not sort_order:
        return rows
    return (
        rows.withColumn("_from", spark_partition_id())
        .orderBy(*sort_columns(sort_order), "_from")
        .drop("_from")
    )


def _version_file_path(table: Table, version_number: int) -> str:
    return f"{table.name}/versions/{version_number:010d}.json"
