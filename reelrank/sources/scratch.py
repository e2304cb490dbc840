"""Storage of intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from reelrank.session import is_single_machine
from reelrank.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only single-machine sessions may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelrank-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_create_application_folder(spark.sparkContext, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, enabling accurate size statistics and column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions; cheaper than :func:`materialize` for long vectors.

    Upstream shuffle files are deleted immediately. Spark would otherwise keep them until garbage collection.
    """
    get_shared_folder(df.sparkSession)
    copy_df = df.select("*")
    checkpointed_df = copy_df.checkpoint()
    free_shuffle_files(copy_df)
    return checkpointed_df


def free_shuffle_files(computed_df: DataFrame) -> None:
    """Trigger immediate cleanup of the shuffle files of a DataFrame that was just collected or checkpointed."""
    computed_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


def release_checkpoint(checkpointed_df: DataFrame) -> None:
    """Immediately delete the :func:`checkpoint` backing a DataFrame. It must not be read afterwards."""
    cleaner = checkpointed_df.sparkSession.sparkContext._jsc.sc().cleaner()
    if cleaner.isDefined():
        leaf_plan = (
            checkpointed_df._jdf.queryExecution().logical().collectLeaves().head()
        )
        cleaner.get().doCleanCheckpoint(leaf_plan.rdd().id())


@cache
def _create_application_folder(context: SparkContext, shared: str) -> str:
    return Folder(context, shared).make_temporary(f"reelrank-{uuid.uuid4().hex}")
