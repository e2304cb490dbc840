"""Corpus table reader and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from reelrank.limits import BROADCAST_BYTES
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import estimate_size_bytes
from reelrank.sources.scratch import materialize

# Minimum stored text size that justifies a task, and the table size below which file splits give too few partitions.
BYTES_PER_CORE = 1 << 19
SMALL_TABLE_BYTES = 24 << 20
# Estimated size of a row with a few numeric columns in a join's hash table.
JOIN_ROW_BYTES = 64
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from the directory ``source``.

    Also caps the session's Arrow batch size unless it is already configured. The default of 10,000 rows uses
    tens of megabytes in every Python worker, and several times that in executor off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{str(source).rstrip('/')}/{table_name}.parquet")


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table, which is often a single row group, to parallelize compute-heavy work."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // BYTES_PER_CORE
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < SMALL_TABLE_BYTES
        else df
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def sample_texts(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the ``text`` of about ``sample_size`` documents, or of all documents if there are fewer."""
    fraction = min(1.0, sample_size / max(1, docs.count()))
    return docs.select(text_or_empty().alias("text")).sample(fraction, seed)


def size_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Join to a lookup table with few rows per ``key``, choosing the join strategy by its materialized size.

    Uses a broadcast join if the table fits the broadcast limit, and otherwise a shuffle join that salts hot keys.
    ``payload_bytes`` is the size of a lookup row's strings and arrays.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(lit(payload_bytes).cast("long") + JOIN_ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES.of(fact_df.sparkSession):
        return fact_df.join(broadcast(lookup_df), key, how)
    return lookup_join(fact_df, lookup_df, key, how)
