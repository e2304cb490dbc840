"""Tests for the shared DataFrame helpers: Arrow batch size limits and size-aware broadcast joins."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelrank.llm.corpus import ARROW_BATCH_BYTES, size_aware_join, read_table
from tests.llm.texts import write_corpus


def test_read_table_limits_arrow_batch_size(spark, tmp_path):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    docs = read_table(
        spark,
        write_corpus(tmp_path, documents=[(n, "x" * 100_000) for n in range(200)]),
        "documents",
    )
    assert docs.agg(F.max(batch_bytes("text"))).first()[0] < 1.1 * ARROW_BATCH_BYTES


def test_join_broadcasts_only_within_size_limit(spark, tight_limits, capsys):
    for num_rows, expect_broadcast in (10, True), (1000, False):
        joined = size_aware_join(spark.range(5000), spark.range(num_rows), "id")
        joined.explain()
        assert (
            "Broadcast" in capsys.readouterr().out
        ) == expect_broadcast and joined.count() == num_rows
