"""Tests that pruning candidates with quantized vectors reduces work without dropping any results."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators.arrays import matrix_to_list_column
from reelrank.operators.search import coarse, dense
from reelrank.operators.search.shortlists import Cutoff, keys, build_ranked_lists

VECTOR_DISTRIBUTIONS = {
    "spread out": lambda noise: noise,
    "common offset": lambda noise: noise + 5,
    "nearly equal": lambda noise: 1 + 1e-14 * noise,
    "equal": np.ones_like,
    "zero": np.zeros_like,
    "signs": np.sign,
    "one direction": lambda noise: noise[:, :1] * np.ones_like(noise),
    "uneven lengths": lambda noise: noise * np.exp(5 * noise[:, :1]),
    "tiny": lambda noise: 1e-45 * noise,
    "huge": lambda noise: 1e45 * noise,
}


@pytest.mark.parametrize("entries", [1, 3, 32, coarse.MAX_ENTRIES])
@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_screen_keeps_scores_just_above_threshold(shape, entries):
    rng = np.random.default_rng(1)
    movies = VECTOR_DISTRIBUTIONS[shape](rng.normal(size=(300, entries)))
    movie_indices = rng.permutation(300)[:203]
    for query_distribution in sorted(VECTOR_DISTRIBUTIONS.keys() - {"zero"}):
        queries = VECTOR_DISTRIBUTIONS[query_distribution](
            rng.normal(size=(203, entries))
        )
        scores = queries @ movies[movie_indices].T
        thresholds = np.nextafter(np.sort(scores, axis=1).diagonal(), -np.inf)
        with mock.patch.multiple(
            coarse, PASSING_SHARE=1, CACHED_CELLS=1024, ROW_CELLS=16
        ):
            candidates = coarse.QuantizedMovies(movies, queries[:50]).screen(
                queries, thresholds, movie_indices
            )
        assert np.isin(np.flatnonzero(scores > thresholds[:, None]), candidates).all()
        assert np.all(np.diff(candidates) > 0) and np.all(candidates < scores.size)


@pytest.mark.parametrize("floor", [-np.inf, 0.0])
def test_screen_returns_none_when_too_many_scores_pass(floor):
    vectors = np.random.default_rng(2).normal(size=(2000, 8))
    assert (
        coarse.QuantizedMovies(vectors, vectors).screen(
            vectors[:9], np.full(9, floor), np.arange(2000)
        )
        is None
    )


@pytest.mark.parametrize(
    "passing_share", [coarse.PASSING_SHARE, -1], ids=["used", "given up"]
)
def test_quantized_screen_prunes_most_of_large_catalogue(passing_share):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(128, 32))
    movies = np.tile(rng.normal(size=(20_001, 32)), (2, 1))
    ranked = np.argsort(-keys(queries @ movies.T), axis=1, kind="stable")
    query_table = pa.table(
        {
            "id": range(len(queries)),
            "features": matrix_to_list_column(queries),
            "seen": list(ranked[:, :3]),
        }
    )
    movie_table = pa.table(
        {"id": range(len(movies)), "features": matrix_to_list_column(movies)}
    )
    with (
        mock.patch.object(dense, "GROUP_QUERIES", 64),
        mock.patch.object(coarse, "PASSING_SHARE", passing_share),
        mock.patch.object(dense, "_screen", wraps=dense._screen) as dense_screen_spy,
    ):
        recs = pa.Table.from_batches(
            build_ranked_lists(
                dense.scan_vectors(query_table, movie_table, Cutoff(4)), Cutoff(4)
            )
        )
    actual = [
        [entry["movie_id"] for entry in row]
        for row in recs.sort_by("id")["recommendations"].to_pylist()
    ]
    assert actual == ranked[:, 3:7].tolist()
    scored_pairs = sum(
        len(call.args[0]) * len(call.args[3])
        for call in dense_screen_spy.call_args_list
    )
    assert (scored_pairs < ranked.size / 3) == (passing_share > 0)
