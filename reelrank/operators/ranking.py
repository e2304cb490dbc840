"""Ranking within groups, global row numbering, and conversion of ranked lists between rows and arrays."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    flatten,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from reelrank.functions.scores import quantize_score
from reelrank.sources.scratch import materialize


def order_by_score_desc(score_col: str, tie: str = "movie_id") -> list[Column]:
    """Return the sort order for ranked lists: quantized score descending, then ``tie`` ascending."""
    return [quantize_score(score_col).desc(), asc(tie)]


def order_by_count_desc(
    count_col: str = "count", tie: str = "movie_id"
) -> list[Column]:
    """Return the sort order for exact counts: count descending, then ``tie`` ascending."""
    return [desc(count_col), asc(tie)]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``pos``.

    Spark applies the limit in each task before the shuffle, so large groups are not shuffled in full.
    """
    ranked_df = df.withColumn(
        "pos", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col("pos") <= k)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order without moving all rows to a single partition.

    Rows are numbered within each sorted partition. Only per-partition statistics are collected, to compute offsets.
    """
    monotonic_id = monotonically_increasing_id()
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonic_id}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    )
    first_rows = accumulate((size for _, size, _ in partition_stats), initial=start)
    offsets = {
        partition: first_row - min_id
        for (partition, _, min_id), first_row in zip(partition_stats, first_rows)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, expr(f"_serial + array({offsets_sql})[_part]")
    ).drop("_part", "_serial")


def collect_recommendations(
    df: DataFrame,
    group_cols: Sequence[str],
    movie_col: str,
    score_col: str,
    *detail_cols: str,
    k: int | None = None,
) -> DataFrame:
    """Collect each group into a ``recommendations`` array of ``(movie_id, rating, *detail_cols)``, best first.

    If ``k`` is given, each group is limited to its top ``k`` rows before aggregation.
    """
    if k is not None:
        df = top_k(df, group_cols, order_by_score_desc(score_col, movie_col), k)
    entry = struct(
        col(movie_col).alias("movie_id"), col(score_col).alias("rating"), *detail_cols
    )
    keyed_entry = struct(
        (-quantize_score(score_col)).alias("key"), entry.alias("entry")
    )
    return df.groupBy(*group_cols).agg(
        sort_array(collect_list(keyed_entry))["entry"].alias("recommendations")
    )


def merge_recommendations(
    df: DataFrame, key_col: str, k: int | None = None
) -> DataFrame:
    """Merge the ``recommendations`` arrays per ``key_col`` without exploding them, keeping the top ``k`` if given."""

    def with_sort_key(entry: Column) -> Column:
        return struct(
            (-quantize_score(entry["rating"])).alias("key"), entry.alias("entry")
        )

    merged = sort_array(
        transform(flatten(collect_list("recommendations")), with_sort_key)
    )["entry"]
    return df.groupBy(key_col).agg(
        (merged if k is None else F.slice(merged, 1, k)).alias("recommendations")
    )


def exclude_movie(movie_col: str) -> Column:
    """Remove the ``movie_col`` entry from ``recommendations``, if any. Unlike ``filter``, ``slice`` supports codegen."""
    entries = col("recommendations")
    pos = array_position(entries["movie_id"], col(movie_col)).cast("int")
    remaining = concat(
        F.slice(entries, 1, pos - 1), F.slice(entries, pos + 1, F.size(entries))
    )
    return when(pos > 0, remaining).otherwise(entries)


def explode_recommendations(
    df: DataFrame,
    group_cols: Sequence[str],
    movie_col: str,
    score_col: str = "score",
    *detail_cols: str,
) -> DataFrame:
    """Return one row per entry with a 1-based ``pos``; the inverse of :func:`collect_recommendations`."""
    # With an inner explode, the optimizer adds a filter on the array, which evaluates the array a second time.
    exploded_df = df.select(
        *group_cols, posexplode_outer("recommendations").alias("index", "entry")
    )
    return exploded_df.filter(col("index").isNotNull()).select(
        *group_cols,
        (col("index") + 1).alias("pos"),
        col("entry.movie_id").alias(movie_col),
        *(col(f"entry.{name}") for name in detail_cols),
        col("entry.rating").alias(score_col),
    )
