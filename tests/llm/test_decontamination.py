"""Test leak detection against exhaustive search and on paraphrases, and SVD and LCS against reference versions."""

import random
import re
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries
from reelrank.llm.decontamination import drop_contaminated, find_leaks
from reelrank.llm.decontamination.latent import compute_idf, randomised_svd
from reelrank.llm.decontamination.search import longest_common_subsequence
from reelrank.llm.words import plain_words
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_corpus_table,
    write_corpus,
)

ITEM_SCHEMA = "item_id long, text string"


def normalize_and_pad(text: str) -> str:
    return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))


def paraphrase(text: str, rng: random.Random) -> str:
    """Replace a quarter of the words with one or two random words each."""
    words = text.split()
    for position in rng.sample(range(len(words)), len(words) // 4):
        words[position] = prose(rng.getrandbits(32), rng.randint(1, 2))
    return " ".join(words)


def test_finds_verbatim_leaks_in_typical_documents(spark, site):
    texts = [
        (doc_id, normalize_and_pad(text))
        for doc_id, text in read_corpus_table(site, "documents")
    ]
    items = [
        (item_id, normalize_and_pad(text))
        for item_id, text in read_corpus_table(site, "benchmark")
    ]
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    detected = {row[:2] for row in queries.benchmark_leaks(spark, site).collect()}
    assert verbatim and verbatim <= detected and len(detected) <= 1.1 * len(verbatim)


def test_paraphrase_recall_with_multi_block_benchmark(spark):
    rng = random.Random(0)
    items = [(item_id, prose(item_id, rng.randint(12, 90))) for item_id in range(600)]
    paraphrases = [(item_id, paraphrase(text, rng)) for item_id, text in items]
    contaminated = [
        (n, f"{prose(n + 1000, n % 50)} {text} {prose(n + 2000, 60)}")
        for n, text in paraphrases
    ]
    clean = [(doc_id, prose(doc_id, 300)) for doc_id in range(3000, 3300)]
    leaks_df = find_leaks(
        make_documents_df(spark, contaminated + clean),
        spark.createDataFrame(items, ITEM_SCHEMA),
        block_bytes=120_000,
    )
    leaks = leaks_df.collect()
    assert all(row.doc_id == row.item_id for row in leaks) and len(leaks) >= 0.97 * len(
        items
    )


def test_partial_match_is_flagged_only_when_answer_is_present(spark):
    question, first_half = prose(1, 40), prose(1, 20)
    benchmark_df = spark.createDataFrame(
        [(1, question, "Forty-two apples")], f"{ITEM_SCHEMA}, answer string"
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{first_half} so: forty two apples"),
            (2, f"{first_half} so: pears"),
            (3, "forty two apples"),
        ],
    )
    assert to_multiset(
        find_leaks(docs_df, benchmark_df).select("doc_id", "lcs_share", "has_answer")
    ) == {(1, 0.5, True): 1}


def test_edge_case_documents_and_benchmark_items(spark):
    item, prefix = prose(1, 25), prose(2, 70_000)
    items = [
        (1, item),
        (1, item),
        (None, "short but quite rare"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    contaminated = [(1, f"{prefix} {item.upper()}")] * 2 + [
        (None, f"{prose(3, 30)} Short, but quite rare. {prose(4, 30)}")
    ]
    docs_df = make_documents_df(spark, make_edge_case_documents() + contaminated)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    leaks = find_leaks(docs_df, benchmark_df).collect()
    assert to_multiset([row[:2] for row in leaks]) == {(1, 1): 2, (None, None): 1}
    assert {row[-2:] for row in leaks if row.doc_id} == {
        (len(prefix) + 1, len(prefix) + 1 + len(item))
    }
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_documents()]
    )


def test_empty_documents_or_benchmark_table(spark, tmp_path):
    for tables in {"benchmark": [(1, "a b c")]}, {"documents": [(1, "a b c")]}:
        assert (
            queries.benchmark_leaks(spark, write_corpus(tmp_path, **tables)).count()
            == 0
        )


def test_latent_space_is_fitted_on_all_documents(spark):
    texts = [prose(seed, 5) for seed in range(3000)]
    item = prose(1, 25)
    with mock.patch(
        "reelrank.llm.decontamination.randomised_svd", wraps=randomised_svd
    ) as svd_spy:
        find_leaks(
            make_documents_df(spark, list(enumerate(texts))),
            spark.createDataFrame([(1, item)], ITEM_SCHEMA),
        )
    assert sorted(row.text for row in svd_spy.call_args.args[0].collect()) == sorted(
        [*texts, item]
    )


def test_tf_idf_singular_values_match_numpy(spark):
    rng = random.Random(0)
    terms = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(terms[n % 3 * 15 :][:30], k=30)) for n in range(200)]
    term_counts = np.array(
        [[text.split().count(term) for term in terms] for text in texts]
    )
    expected_idf = 1 + np.log(201 / (1 + (term_counts > 0).sum(axis=0)))
    tf_idf = (
        term_counts
        * expected_idf
        / np.linalg.norm(term_counts * expected_idf, axis=1, keepdims=True)
    )

    texts_df = spark.createDataFrame(
        [(text, 1.0) for text in texts], "text string, weight double"
    )
    vocabulary = pd.Index(plain_words(pa.array(terms)).hashes)
    idf = compute_idf(texts_df, vocabulary)
    np.testing.assert_allclose(idf, [*expected_idf, 0], rtol=1e-6)
    singular_values, _ = randomised_svd(
        texts_df, vocabulary, idf, rank=3, seed=0, power_steps=3
    )
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(tf_idf, compute_uv=False)[:3], rtol=5e-3
    )


@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
@settings(deadline=None)
def test_lcs_is_a_common_subsequence_of_maximum_length(query, region):
    lcs_lengths = np.zeros((len(query) + 1, len(region) + 1), int)
    for i, j in np.ndindex(len(query), len(region)):
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + (query[i] == region[j]),
            lcs_lengths[i, j + 1],
            lcs_lengths[i + 1, j],
        )
    positions = longest_common_subsequence(query, region)
    query_iter = iter(query)
    assert len(positions) == lcs_lengths[-1, -1] and positions == sorted(set(positions))
    assert all(region[position] in query_iter for position in positions)
