"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from reelrank.limits import BROADCAST_BYTES, MAX_ROWS_PER_KEY, MAX_PARTITIONS, pieces
from reelrank.operators.partitioning import (
    is_auto_broadcastable,
    estimate_aggregation_tasks,
)
from reelrank.sources.scratch import materialize

# Expected number of sampled rows for a key that is right at the hot-key threshold.
SAMPLED_ROWS = 200
# Longer lists are not joined once per position, since that plan would be slow to compile.
MAX_JOINED_POSITIONS = 32
# Per-row overhead of a broadcast, excluding the value itself.
BROADCAST_ROW_BYTES = 64


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` with a dimension table that has few rows per ``key``. ``how`` is inner, left, semi or anti.

    If either side is within Spark's broadcast threshold, this is a plain join. Otherwise the keys of
    ``facts``, or of the cheaper table ``keys_from``, are sampled and the hot keys are salted.
    Adaptive execution cannot handle this skew: it does not split a join whose other side is an aggregate.
    """
    key_source = facts if keys_from is None else keys_from
    if is_auto_broadcastable(dimension) or is_auto_broadcastable(key_source):
        return facts.join(dimension, key, how)
    limit = MAX_ROWS_PER_KEY.of(facts.sparkSession)
    salt_counts = {
        value: pieces(row_count, limit)
        for value, row_count in find_hot_keys(key_source, key, limit).items()
    }
    # The partition id spreads duplicate rows, and the values spread rows within a partition. Both are stable on retry.
    deterministic_cols = [
        facts[index]
        for index, field in enumerate(facts.schema)
        if _is_deterministic_type(field.dataType)
    ]
    return salted_join(
        facts,
        dimension,
        key,
        salt_counts,
        xxhash64(spark_partition_id(), *deterministic_cols),
        how,
    )


def look_up_lists(
    df: DataFrame,
    key: str,
    column: str,
    lookup_table: DataFrame,
    max_length: int,
    in_order: bool = False,
) -> DataFrame:
    """Replace each id in the array ``column`` with that ``id``'s ``value`` in ``lookup_table``, or null if unmatched.

    Arrays must hold 1 to ``max_length`` ids. ``df`` is read several times, and is returned sorted by its unique
    ``key`` if ``in_order`` is set. If the referenced values fit in a broadcast, they are joined once per array
    position, which avoids exploding the arrays and shuffling them with their values.
    """
    spark = df.sparkSession
    referenced = materialize(
        lookup_table.join(
            df.select(explode(column).alias("id")).groupBy("id").count(), "id"
        )
    )
    row_bytes = (
        zeroifnull(octet_length(col("value").cast("string"))) + BROADCAST_ROW_BYTES
    )
    size_bytes, entry_count = (
        referenced.agg(F.sum(row_bytes), F.sum("count")).fillna(0).first()
    )
    referenced = referenced.select("id", "value")
    if max_length > MAX_JOINED_POSITIONS or size_bytes > BROADCAST_BYTES.of(spark):
        entries = lookup_join(
            df.select(key, posexplode(column).alias("pos", "id")),
            referenced,
            "id",
            "left",
        )
        lists = entries.groupBy(key).agg(
            sort_array(collect_list(struct("pos", "value")))["value"].alias(column)
        )
        result = df.drop(column).join(lists, key).select(*df.columns)
        return result.orderBy(key) if in_order else result
    if in_order:
        df = df.repartitionByRange(estimate_aggregation_tasks(spark, entry_count), key)
    joined = df
    value_cols = [f"_value{position}" for position in range(max_length)]
    for position, value_col in enumerate(value_cols):
        join_condition = get(column, position) == col("_id")
        joined = joined.join(
            broadcast(referenced.toDF("_id", value_col)), join_condition, "left"
        ).drop("_id")
    result = joined.withColumn(
        column, F.slice(array(*value_cols), 1, size(column))
    ).select(*df.columns)
    # Sort last, because the optimizer would drop a sort placed before the joins.
    return result.sortWithinPartitions(key) if in_order else result


def find_hot_keys(df: DataFrame, key: str, limit: int) -> dict:
    """Return estimated row counts for the keys with more than ``limit`` rows. The estimates only affect performance.

    At most ``MAX_PARTITIONS`` keys are returned, since any further key has fewer rows than an average task.
    """
    fraction = min(1.0, SAMPLED_ROWS / max(1, limit))
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("rows"))
    )
    return dict(
        counts.filter(col("rows") > limit)
        .orderBy(desc("rows"))
        .limit(MAX_PARTITIONS)
        .collect()
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_counts: Mapping[object, int],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join with each key in ``salt_counts`` spread over at least that many salts, replicating its dimension rows."""
    if not salt_counts:
        return facts.join(dimension, key, how)
    # Rounding up to powers of two keeps the number of IN lists small, however many keys are hot.
    keys_by_salt_count = defaultdict(list)
    for value, count in salt_counts.items():
        keys_by_salt_count[1 << (count - 1).bit_length()].append(value)
    num_salts = when(isnull(key), salt_counts.get(None, 1))
    for count, values in keys_by_salt_count.items():
        num_salts = num_salts.when(col(key).isin(values), count)
    num_salts = num_salts.otherwise(1)
    salted = facts.withColumn("_salt", pmod(salt_by, num_salts).cast("int"))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _is_deterministic_type(data_type: DataType) -> bool:
    """Return whether values of this type are bit-identical when recomputed. Float sums and arrays may not be."""
    if isinstance(data_type, StructType):
        return all(_is_deterministic_type(field.dataType) for field in data_type)
    return isinstance(data_type, (IntegralType, StringType, BooleanType))
