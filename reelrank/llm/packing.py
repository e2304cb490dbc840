"""Length-bucketed sequence batching that minimises padding for a given number of buckets.

Every sequence is padded to its bucket's boundary. Dynamic programming over the length histogram finds
the optimal boundaries, and each bucket is then split into batches that fill a token budget.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.limits import MAX_ROWS_PER_KEY, pieces
from reelrank.llm.corpus import size_aware_join
from reelrank.llm.tokenizer import Tokenizer
from reelrank.llm.words import make_text_udf
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import replicate_rows
from reelrank.sources.scratch import materialize

MAX_LENGTH = 2048
NUM_BUCKETS = 16
TOKEN_BUDGET = 1 << 16
MIN_SUB_BUCKETS = 256


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 42,
) -> DataFrame:
    """Assign every token of every ``text`` to a batch, returning one row per sequence.

    A sequence is the ``n_tokens`` tokens starting at ``token_start`` in the document identified by ``doc_id`` and
    ``text_hash``. It is row ``position`` of batch ``batch_id``, padded to ``padded_length``, the boundary of
    its ``bucket``. A batch holds at most ``token_budget`` tokens including padding, and only the last batch in a
    bucket can be partial. The order within a bucket is random and depends only on the input rows and ``seed``.

    A text longer than ``max_length`` is split into several sequences, and a null or empty text yields one empty
    sequence. Null ids and duplicate rows are packed like any other row, other columns are ignored, and empty
    input yields no rows.
    """
    if token_budget < max_length:
        raise ValueError("the token budget must hold a sequence of the maximum length")
    token_count_udf = make_text_udf(
        lambda texts: pc.list_value_length(tokenizer.encode(texts)), "int"
    )
    counts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        token_count_udf("text").alias("tokens"),
    )
    counts = materialize(
        counts.groupBy(counts.columns).agg(F.count("*").alias("copies"))
    )
    # Number duplicate rows so that each copy is assigned to a batch independently and deterministically.
    counts = replicate_rows(
        counts,
        "copy",
        counts.agg(F.max("copies")).first()[0] or 1,
        "text_hash",
        col("copies"),
    )
    starts = sequence(lit(0), greatest(col("tokens") - 1, lit(0)), lit(max_length))
    sequences = counts.withColumn("token_start", explode(starts))
    sequences = sequences.withColumn(
        "n_tokens", least(col("tokens") - col("token_start"), lit(max_length))
    )

    histogram = np.zeros(max_length + 1, np.int64)
    for length, count in sequences.groupBy("n_tokens").count().collect():
        histogram[max(1, length)] += count
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_counts = -(-np.diff(np.cumsum(histogram)[[0, *boundaries]]) // batch_sizes)
    batch_offsets = (np.cumsum(batch_counts) - batch_counts).tolist()

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    num_sub_buckets = max(
        MIN_SUB_BUCKETS, pieces(histogram.sum(), MAX_ROWS_PER_KEY.of(docs.sparkSession))
    )
    numbered = _number_within_buckets(
        sequences.withColumn("bucket", bucket), num_sub_buckets, seed
    )
    batch_size = lit(batch_sizes)[col("bucket")]
    return numbered.select(
        "doc_id",
        "text_hash",
        "token_start",
        "n_tokens",
        "bucket",
        lit(boundaries)[col("bucket")].alias("padded_length"),
        (
            lit(batch_offsets)[col("bucket")]
            + call_function("div", col("number"), batch_size)
        ).alias("batch_id"),
        (col("number") % batch_size).cast("int").alias("position"),
    )


def materialise_batches(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer, padding_token: int
) -> DataFrame:
    """Build the training batches in ``plan``, with ``batch_id``, ``doc_ids``, ``lengths`` and padded ``tokens``."""
    texts = docs.select(xxhash64("text").alias("text_hash"), "text").dropDuplicates(
        ["text_hash"]
    )
    encoded = texts.select(
        "text_hash",
        make_text_udf(tokenizer.encode, "array<int>")("text").alias("tokens"),
    )
    padding = array_repeat(lit(padding_token), col("padded_length") - col("n_tokens"))
    padded = concat(
        F.slice("tokens", col("token_start") + 1, col("n_tokens")), padding
    ).alias("tokens")
    rows = sort_array(
        collect_list(struct("position", "doc_id", "n_tokens", padded))
    ).alias("rows")
    batches = lookup_join(plan, encoded, "text_hash").groupBy("batch_id").agg(rows)
    return batches.select(
        "batch_id",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.n_tokens").alias("lengths"),
        "rows.tokens",
    )


def find_optimal_boundaries(histogram: Sequence[int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending boundaries that minimise padding for a histogram of sequence lengths.

    An optimal boundary is always an observed length. Ties are broken in favour of lower boundaries.
    """
    lengths = np.flatnonzero(histogram)
    prefix_sums = np.append(0, np.cumsum(np.asarray(histogram)[lengths]))
    # cost[i] is the minimum padded token count for the i shortest distinct lengths, using the buckets added so far.
    cost = prefix_sums * np.append(0, lengths)
    splits = []
    for _ in range(1, buckets):
        next_cost = np.zeros_like(cost)
        best_split = np.zeros_like(cost)
        for end in range(1, len(cost)):
            totals = (
                cost[:end] + (prefix_sums[end] - prefix_sums[:end]) * lengths[end - 1]
            )
            next_cost[end], best_split[end] = totals.min(), totals.argmin()
        cost = next_cost
        splits.append(best_split)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = splits.pop()[end] if splits else 0
    return boundaries[::-1]


def _number_within_buckets(
    sequences: DataFrame, num_sub_buckets: int, seed: int
) -> DataFrame:
    """Add ``number``, a contiguous zero-based index per bucket. Buckets are salted to avoid sorting one as a whole."""
    key_columns = ("doc_id", "text_hash", "copy", "token_start")
    salted = sequences.withColumn("draw", xxhash64(lit(seed), *key_columns))
    salted = salted.withColumn(
        "lot",
        col("bucket").cast("long") * num_sub_buckets
        + pmod("draw", lit(num_sub_buckets)),
    )
    sizes = salted.groupBy("bucket", "lot").agg(F.count("*").alias("rows"))
    offset = F.sum("rows").over(Window.partitionBy("bucket").orderBy("lot")) - col(
        "rows"
    )
    with_offsets = size_aware_join(
        salted, sizes.select("lot", offset.alias("before")), "lot"
    )
    local_index = (
        row_number().over(Window.partitionBy("lot").orderBy("draw", *key_columns)) - 1
    )
    return with_offsets.withColumn("number", col("before") + local_index)
