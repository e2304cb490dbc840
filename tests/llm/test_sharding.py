"""Test that sharding preserves all rows, balances shard sizes, leaves no slot gaps and shuffles reproducibly."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, lit

from reelrank.llm import queries
from reelrank.llm.sharding import fisher_yates_permutation, write_shards
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_corpus_table,
    write_corpus,
)


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_typical_documents_are_shuffled_into_balanced_shards(spark, site):
    actual = queries.shuffled_shards(spark, site).orderBy("shard", "slot").collect()
    contents = [
        (doc_id, text.encode()) for doc_id, text in read_corpus_table(site, "documents")
    ]
    assert to_multiset([row[:3] for row in actual]) == to_multiset(
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in contents]
    )
    assert_shards_balanced_and_contiguous(actual, 16)
    assert (
        abs(np.corrcoef([row.doc_id for row in actual], range(len(actual)))[0, 1]) < 0.1
    )


def test_edge_cases_and_duplicates_are_distributed_regardless_of_partitioning(
    spark, tmp_path, any_limits
):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, prose(doc_id, 5)) for doc_id in range(200)),
        *[(7777, "same")] * 200,
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"shard": lit("old"), "tags": create_map(lit("a"), "doc_id")}
    )

    def write_and_collect(dir_name: str, df, seed: int) -> list:
        shards_df = write_shards(
            df, str(tmp_path / dir_name), 5, seed, bucket_bytes=50_000
        )
        return shards_df.orderBy("shard", "slot").collect()

    actual = write_and_collect("first", docs_df, 1)
    assert to_multiset([row[:2] for row in actual]) == to_multiset(rows) and all(
        row.tags == {"a": row.doc_id} for row in actual
    )
    assert_shards_balanced_and_contiguous(actual, 5)
    assert max(Counter(row.shard for row in actual if row.doc_id == 7777).values()) < 60
    assert (
        write_and_collect("again", docs_df.repartition(7), 1)
        == actual
        != write_and_collect("other", docs_df, 2)
    )


def test_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates_permutation(4, rng)) for _ in range(12_000)
    )
    assert (
        len(permutation_counts) == 24
        and 400
        < min(permutation_counts.values())
        <= max(permutation_counts.values())
        < 600
    )


def test_handles_empty_input_and_rejects_existing_target(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    assert queries.shuffled_shards(spark, corpus_dir).count() == 0
    with pytest.raises(AnalysisException):
        queries.shuffled_shards(spark, corpus_dir, target=corpus_dir)
