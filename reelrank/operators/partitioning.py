"""Partitioning helpers for stages whose cost Spark cannot infer from their input size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from reelrank.limits import (
    MAX_PARTITIONS,
    TASK_BYTES,
    round_up_to_core_multiple,
    pieces,
)

# Maximum number of copies made of a row at each level of the replication tree.
FAN_OUT = 32
# Assumed cost of an expensive stage, as a multiple of the cost of reading its input.
EXPANSION_FACTOR = 16
# Approximate size of a group of a few numbers or words in an aggregation's hash table.
GROUP_BYTES = 128


def hash_bucket(num_buckets: int | Column, column: str | Column) -> Column:
    """Hash the column's value to a deterministic bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def repartition_by_index(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Give each value ``0..num_partitions-1`` of an int column its own partition, avoiding hash collisions."""
    return df.repartitionById(min(num_partitions, MAX_PARTITIONS), column)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an expensive stage, using between the core count and the shuffle partition count.

    The explicit partition count stops adaptive execution from coalescing partitions by size.
    """
    spark = df.sparkSession
    target_partitions = pieces(
        estimate_size_bytes(df) * EXPANSION_FACTOR, TASK_BYTES.of(spark)
    )
    return df.repartition(
        round_up_to_core_multiple(
            spark, min(target_partitions, _get_shuffle_partitions(df))
        ),
        *keys
    )


def estimate_aggregation_tasks(spark: SparkSession, num_groups: float) -> int:
    """Estimate the number of tasks needed to aggregate up to ``num_groups`` groups in memory.

    When nearly every row is its own group, map-side aggregation saves nothing and holds a whole
    uncompressed input split in one hash table. Such data is better repartitioned first.
    """
    return min(
        round_up_to_core_multiple(
            spark, pieces(num_groups * GROUP_BYTES, TASK_BYTES.of(spark))
        ),
        MAX_PARTITIONS,
    )


def replicate_rows(
    df: DataFrame,
    index_col: str,
    max_copies: int,
    by: str,
    copies: Column | None = None,
) -> DataFrame:
    """Replicate each row ``copies`` times (default ``max_copies``), numbering the copies from 0 in ``index_col``.

    A small table has few partitions, whose tasks would have to write every copy. Large fan-outs are therefore
    built as a tree, with a shuffle between levels that co-locates rows with the same ``by`` value.
    """
    num_copies = lit(max_copies) if copies is None else copies
    step = 1
    while step * FAN_OUT < max_copies:
        step *= FAN_OUT
    df = df.withColumn(index_col, explode(sequence(lit(0), num_copies - 1, lit(step))))
    while step > 1:
        child_indices = sequence(
            index_col,
            least(col(index_col) + step, num_copies) - 1,
            lit(step // FAN_OUT),
        )
        df = df.repartition(_get_shuffle_partitions(df), by, index_col).withColumn(
            index_col, explode(child_indices)
        )
        step //= FAN_OUT
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job. The estimate only affects performance."""
    return min(
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())),
        1 << 63,
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
