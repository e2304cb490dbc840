"""Tests for reloading a warehouse and cleaning up retired table versions. The CSV lines are synthetic."""

import json
import logging
import shutil
from pathlib import Path
from unittest import mock

import pytest

from reelrank import tables
from reelrank.plans.housekeeping import reload_warehouse
from reelrank.sources.files import Folder
from reelrank.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.sites import write_csv

MEANS_TABLE = tables.TOP_MOVIE


def write_mean_versions(warehouse: Warehouse, *means: float) -> None:
    for mean in means:
        warehouse.replace(
            MEANS_TABLE,
            warehouse.spark.createDataFrame([(1, mean)], MEANS_TABLE.schema),
        )


def test_reloads_in_same_run_do_not_accumulate_stale_data(
    spark, tmp_path, target, caplog
):
    input_dir = tmp_path / "delivery"
    write_csv(
        input_dir / "movies.csv", [f"{movie_id},,Drama" for movie_id in range(20)]
    )
    write_csv(input_dir / "ratings.csv", ["1,1,4,0"] * 3)
    write_csv(input_dir / "tags.csv", [",,,"])
    reload_warehouse(spark, str(input_dir), target)
    write_csv(input_dir / "ratings_late.csv", ["2,2,3,0"] * 4)
    with caplog.at_level(logging.INFO, "reelrank"):
        report = {
            row.table_name: row
            for row in reload_warehouse(spark, str(input_dir), target).collect()
        }

    assert len(report) == len(list(Path(target).glob("*/data/*"))) == 8
    assert {row.stale_bytes for row in report.values()} == {0}
    row_counts = {
        name: (row.replaced_rows, row.row_count, len(row.preview))
        for name, row in report.items()
    }
    assert (row_counts["Movie"], row_counts["Rating"], row_counts["HotMovie"]) == (
        (20, 20, 15),
        (3, 7, 5),
        (1, 2, 2),
    )
    assert json.loads(report["Tag"].preview[0]) == dict.fromkeys(tables.TAG.columns)
    assert [message.split()[0] for message in caplog.messages] == [
        "load",
        "refresh",
        "freed",
        "cleanup",
    ]


def test_cleanup_skips_folders_not_created_by_current_run(spark, tmp_path, target):
    write_mean_versions(Warehouse(spark, target), 1.0)
    copied_warehouse = Warehouse(
        spark, shutil.copytree(target, str(tmp_path / "inherited"))
    )
    write_mean_versions(copied_warehouse, 2.0)
    unowned_folders = copied_warehouse.retired_folders(MEANS_TABLE)
    unowned_bytes = copied_warehouse.retired_bytes(MEANS_TABLE)
    write_mean_versions(copied_warehouse, 3.0)
    owned_bytes = copied_warehouse.retired_bytes(MEANS_TABLE) - unowned_bytes

    assert copied_warehouse.free_retired(MEANS_TABLE) == owned_bytes > 0
    assert (
        copied_warehouse.retired_folders(MEANS_TABLE) == unowned_folders
        and len(unowned_folders) == 1
    )
    with pytest.raises(PermissionError):
        copied_warehouse.folder.remove_own(MEANS_TABLE.name)
    assert collect_sorted_rows(copied_warehouse.read(MEANS_TABLE)) == [(1, 3.0)]


def test_interrupted_cleanup_leaves_table_readable(spark, target):
    warehouse = Warehouse(spark, target)
    original_remove = Folder.remove_own
    write_mean_versions(warehouse, 1.0, 2.0, 3.0)

    def remove_then_raise(folder: Folder, name: str) -> None:
        original_remove(folder, name)
        raise InterruptedError

    with mock.patch.object(Folder, "remove_own", remove_then_raise), pytest.raises(
        InterruptedError
    ):
        warehouse.free_retired(MEANS_TABLE)
    assert len(warehouse.retired_folders(MEANS_TABLE)) == 1 and collect_sorted_rows(
        warehouse.read(MEANS_TABLE)
    ) == [(1, 3.0)]
    assert warehouse.free_retired(MEANS_TABLE) > 0 and not warehouse.retired_folders(
        MEANS_TABLE
    )
