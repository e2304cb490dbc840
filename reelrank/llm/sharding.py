"""Shuffle a table of any size into equally sized shards with a two-pass external shuffle.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a random permutation of all
records, and the shards are equally sized contiguous ranges of that permutation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelrank.limits import pieces
from reelrank.llm.corpus import size_aware_join
from reelrank.llm.words import lengths_to_offsets
from reelrank.operators.arrays import column_to_numpy
from reelrank.operators.partitioning import repartition_by_index, replicate_rows
from reelrank.sources.scratch import materialize

BUCKET_BYTES = 32 << 20
# Duplicate rows hash to the same bucket. Their keys are salted once they exceed this fraction of its size.
MAX_DUPLICATE_FRACTION = 1 / 16
FIELD_BYTES = 8


def write_shards(
    df: DataFrame,
    output_path: str,
    num_shards: int = 16,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``df`` in random order as Parquet to the new directory ``output_path``, and return it as read back.

    Adds the columns ``shard``, the partition column, and ``slot``, the row's consecutive zero-based index in its
    shard. Shard row counts differ by at most one. The order depends only on the data and the arguments,
    not on how the input is partitioned.

    Nulls and empty strings are treated as ordinary values, and each duplicate row gets its own slot.
    A row larger than ``bucket_bytes`` is not split. Input columns named ``shard`` or ``slot`` are replaced.
    Empty input produces an empty result.
    """
    df = df.drop("shard", "slot")
    records = df.select(struct("*").alias("record"))
    fields = [col("record")[name].cast("string") for name in df.columns]
    # xxhash64 skips nulls, so include a null indicator for each field.
    records = records.withColumn(
        "key", xxhash64(lit(seed), *fields, *(field.isNull() for field in fields))
    )
    row_bytes = sum(
        coalesce(octet_length(field), lit(0)).cast("long") + FIELD_BYTES
        for field in fields
    )
    key_stats = materialize(
        records.groupBy("key").agg(
            count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        )
    )

    is_skewed = (col("copies") > 1) & (
        col("bytes") > bucket_bytes * MAX_DUPLICATE_FRACTION
    )
    total_bytes, max_copies = key_stats.agg(
        F.sum("bytes"), F.max(when(is_skewed, col("copies")))
    ).first()
    num_buckets = max(num_shards, pieces(total_bytes or 0, bucket_bytes))
    key_counts = key_stats.filter(~is_skewed).select("key", "copies")
    if max_copies:
        flagged = size_aware_join(
            records,
            key_stats.filter(is_skewed).select("key", lit(True).alias("crowd")),
            "key",
            "left",
        )
        salted = _assign_unique_keys(flagged.filter("crowd"), fields, max_copies)
        records = (
            flagged.filter(col("crowd").isNull()).drop("crowd").unionByName(salted)
        )
        key_counts = key_counts.unionByName(
            salted.select("key", lit(1).alias("copies"))
        )

    bucket = pmod("key", lit(num_buckets)).cast("int").alias("bucket")
    counts = key_counts.groupBy(bucket).agg(F.sum("copies").alias("rows")).toArrow()
    bucket_rows = np.zeros(num_buckets, np.int64)
    bucket_rows[column_to_numpy(counts["bucket"])] = column_to_numpy(counts["rows"])

    bucketed = repartition_by_index(
        records.select(bucket, "key", "record"), "bucket", num_buckets
    )
    shuffled = _shuffle_buckets(
        bucketed, lengths_to_offsets(bucket_rows), num_shards, seed
    ).select("record.*", "slot", "shard")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
    return df.sparkSession.read.schema(shuffled.schema).parquet(output_path)


def fisher_yates_permutation(size: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniformly random permutation of ``0..size-1`` using the Fisher-Yates shuffle."""
    order = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def _assign_unique_keys(
    records: DataFrame, fields: list[Column], max_copies: int
) -> DataFrame:
    """Salt duplicate records: deduplicate and count them, then replicate each with a unique key per copy."""
    deduplicated = records.groupBy("key", array(*fields).alias("content")).agg(
        first("record").alias("record"), count("*").alias("copies")
    )
    replicated = replicate_rows(
        materialize(deduplicated.drop("content")),
        "copy",
        max_copies,
        "key",
        col("copies"),
    )
    return replicated.select("record", xxhash64("key", "copy").alias("key"))


def _shuffle_buckets(
    bucketed: DataFrame, bucket_offsets: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    shard_offsets = np.array(
        [int(bucket_offsets[-1]) * shard // num_shards for shard in range(num_shards)]
    )

    def shuffle_bucket(records: pa.Table) -> pa.Table:
        bucket = records["bucket"][0].as_py()
        positions = np.arange(bucket_offsets[bucket], bucket_offsets[bucket + 1])
        if len(positions) != len(records):
            raise RuntimeError(
                "the rows changed between counting and scattering; store them before sharding"
            )
        # Records arrive in arbitrary order. Sort by key first so that task retries are deterministic.
        key_order = column_to_numpy(pc.sort_indices(records["key"]))
        order = key_order[
            fisher_yates_permutation(
                len(records), np.random.default_rng([seed, bucket])
            )
        ]
        shard = (np.searchsorted(shard_offsets, positions, side="right") - 1).astype(
            np.int32
        )
        return pa.table(
            {
                "record": records["record"].take(order),
                "slot": positions - shard_offsets[shard],
                "shard": shard,
            }
        )

    schema = (
        bucketed.select("record").schema.add("slot", "long").add("shard", "integer")
    )
    return bucketed.groupBy("bucket").applyInArrow(shuffle_bucket, schema)
