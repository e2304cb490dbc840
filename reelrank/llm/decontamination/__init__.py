"""Detect documents that leak benchmark items, verbatim or paraphrased, using latent semantic retrieval.

The benchmark is processed in blocks of bounded size. For each block, the item terms are weighted by their IDF
over the whole corpus, and a randomised SVD fits a latent space to the item passages and all corpus passages.
Every document passage is then projected into that space and compared with the block within its own partition,
so no text is shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelrank.limits import pieces
from reelrank.llm.corpus import text_or_empty
from reelrank.llm.decontamination.latent import compute_idf, randomised_svd
from reelrank.llm.decontamination.search import (
    LEAK_TYPE,
    BenchmarkIndex,
    LeakThresholds,
)
from reelrank.llm.words import plain_words, make_text_udf
from reelrank.sources.scratch import materialize

LATENT_RANK = 128
# Bytes of benchmark text per block. A block's index is sent to every task and can be about 100 times this size.
BLOCK_BYTES = 256 << 10
# The largest singular value that a single item's passages can produce, since each word appears in two passages.
MAX_ITEM_SINGULAR_VALUE = math.sqrt(2)
LEAKS_SCHEMA = from_arrow_type(pa.list_(LEAK_TYPE)).simpleString()


def find_leaks(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item that it leaks.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``, ``item_id``,
    the latent ``cosine`` similarity, ``lcs_share`` (the fraction of the item's words found in order in the
    document), ``has_answer``, and ``span_start`` and ``span_end`` as zero-based code point offsets. Matching
    ignores case and punctuation. ``kwargs`` are passed to :func:`build_leak_columns`.

    Texts are searched in full, and the first of equally complete matches is reported. Null and empty documents
    and items never match. Null ids are preserved, duplicate documents produce duplicate rows, and duplicate
    items count once. Other columns are ignored, and the result is empty if either table is empty.
    """
    block_dfs = [
        docs.select("doc_id", leaks.alias("leaks"))
        for leaks in build_leak_columns(docs, benchmark, **kwargs)
    ]
    empty_df = docs.limit(0).select(
        "doc_id", lit(None).cast(LEAKS_SCHEMA).alias("leaks")
    )
    return reduce(DataFrame.union, block_dfs, empty_df).select(
        "doc_id", inline("leaks")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a leak, leaving all columns unchanged."""
    no_leak_conditions = [
        size(leaks) == 0 for leaks in build_leak_columns(docs, benchmark, **kwargs)
    ]
    return reduce(DataFrame.where, no_leak_conditions, docs)


def build_leak_columns(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    rank: int = LATENT_RANK,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 42,
) -> Iterator[Column]:
    """Yield one column per benchmark block of about ``block_bytes``, listing the leaks in each row's ``text``.

    The latent space has ``rank`` dimensions. It is fitted on the block and on all documents, with both sides
    weighted equally. The IDF weights and the search also cover all documents.
    """
    answer = text_or_empty("answer") if "answer" in benchmark.columns else lit("")
    items_df = benchmark.select(
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    items_df = materialize(items_df.distinct())
    corpus_df = docs.select(text_or_empty().alias("text"))
    item_bytes = _total_text_bytes(items_df)
    corpus_bytes = _total_text_bytes(corpus_df)
    num_blocks = pieces(item_bytes, block_bytes)
    background_df = corpus_df.withColumn(
        "weight",
        lit(min(1.0, math.sqrt(item_bytes / num_blocks / max(1, corpus_bytes)))),
    )
    for block_id in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        block_table = block_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        vocabulary = pd.Index(
            np.unique(plain_words(block_table["text"].combine_chunks()).hashes)
        )
        if len(vocabulary):
            idf = compute_idf(docs, vocabulary)
            training_df = block_df.select("text", lit(1.0).alias("weight")).unionByName(
                background_df
            )
            singular_values, components = randomised_svd(
                training_df, vocabulary, idf, rank, seed
            )
            # Components with larger singular values capture what many items share, such as their language.
            # Scale them down, or any two passages would look similar.
            components /= np.maximum(singular_values, MAX_ITEM_SINGULAR_VALUE)
            index = BenchmarkIndex(
                block_table, vocabulary, idf[:, None] * components, thresholds
            )
            yield make_text_udf(index.leaks, LEAKS_SCHEMA)("text")


def _total_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(concat_ws("", *df.columns)))).first()[0] or 0
