"""Test bucket boundaries against brute force, and that texts round-trip exactly through batches."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries
from reelrank.llm.packing import (
    materialise_batches,
    find_optimal_boundaries,
    plan_batches,
)
from reelrank.llm.tokenizer import Tokenizer
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    read_corpus_table,
    write_corpus,
)


@pytest.fixture
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark)


def assert_full_batches(plan: list, token_budget: int) -> None:
    batches = defaultdict(list)
    boundaries = {row.padded_length for row in plan}
    for row in plan:
        batches[row.batch_id].append(row)
        assert row.padded_length == min(
            boundary for boundary in boundaries if boundary >= row.n_tokens
        )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        (length,) = {row.padded_length for row in rows}
        assert (
            sorted(row.position for row in rows) == list(range(len(rows)))
            and len(rows) * length <= token_budget
        )
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != length
        )
        assert is_last_in_bucket or (len(rows) + 1) * length > token_budget


@given(st.lists(st.integers(1, 12), min_size=1, max_size=30), st.integers(1, 4))
@settings(deadline=None)
def test_boundaries_minimise_padding(lengths, n_buckets):
    def total_padded_length(boundaries) -> int:
        return sum(
            min(boundary for boundary in boundaries if boundary >= length)
            for length in lengths
        )

    optimal = find_optimal_boundaries(np.bincount(lengths), n_buckets)
    assert len(optimal) <= n_buckets and optimal == sorted(set(optimal))
    assert total_padded_length(optimal) == min(
        total_padded_length([*lower, max(lengths)])
        for lower in combinations(range(1, 13), n_buckets - 1)
    )


def test_plan_fills_batches_and_preserves_token_counts(spark, site, tokenizer):
    plan = queries.length_bucket_batches(spark, site).collect()
    token_counts = Counter()
    assert_full_batches(plan, 1 << 16)
    for row in plan:
        token_counts[row.doc_id] += row.n_tokens
    texts = read_corpus_table(site, "documents")
    assert token_counts == {
        doc_id: len(tokenizer.encoding.encode_ordinary(text)) for doc_id, text in texts
    }


def test_edge_case_documents_round_trip_through_batches(spark, tokenizer, any_limits):
    rows = [
        *make_edge_case_documents(),
        (1, "a <|endoftext|> b"),
        *[(2, "the same")] * 100,
    ]
    docs_df = make_documents_df(spark, rows)
    plan_df = plan_batches(
        docs_df, tokenizer, max_length=500, buckets=3, token_budget=2000
    )
    assert_full_batches(plan_df.collect(), 2000)
    assert to_multiset(
        plan_batches(
            docs_df.repartition(5),
            tokenizer,
            max_length=500,
            buckets=3,
            token_budget=2000,
        )
    ) == to_multiset(plan_df)
    actual_chunks = Counter()
    for batch in materialise_batches(
        plan_df, docs_df, tokenizer, padding_token=-1
    ).collect():
        assert len(set(map(len, batch.tokens))) == 1
        for doc_id, length, tokens in zip(
            batch.doc_ids, batch.lengths, batch.tokens, strict=True
        ):
            assert set(tokens[length:]) <= {-1}
            actual_chunks[doc_id, tuple(tokens[:length])] += 1
    texts = [text or "" for _, text in rows]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert tokenizer.encoding.decode_batch(encoded) == texts
    expected_chunks = [
        (doc_id, ids[start : start + 500])
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, max(1, len(ids)), 500)
    ]
    assert actual_chunks == Counter(
        (doc_id, tuple(ids)) for doc_id, ids in expected_chunks
    )


def test_handles_empty_input_and_rejects_budget_below_max_length(
    spark, tmp_path, tokenizer
):
    assert queries.length_bucket_batches(spark, write_corpus(tmp_path)).count() == 0
    with pytest.raises(ValueError):
        plan_batches(
            make_documents_df(spark, []), tokenizer, max_length=100, token_budget=99
        )
