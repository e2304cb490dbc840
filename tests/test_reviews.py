"""Tests for word segmentation, word clouds, new word discovery and sentiment. The short texts here are synthetic."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import prod

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode

from reelrank import tables
from reelrank.operators import new_words
from reelrank.operators.segmentation import Segmenter
from reelrank.plans import reviews
from reelrank.sources.inputs import Inputs
from reelrank.sources.warehouse import Warehouse
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.sites import NOON_UTC, read_rows, write_input_tables


def tokenize_reviews(input_dir: str) -> dict[tuple, list[str]]:
    frequencies = {word: freq for word, freq, _ in read_rows(input_dir, "lexicon")}
    return {
        row[:2]: brute_force.words(row[-1], frequencies)
        for row in set(read_rows(input_dir, "reviews"))
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("好看片", min_size=1, max_size=9) | st.just("ok"), max_size=3),
        max_size=4,
    ),
    st.dictionaries(
        st.text("好看片", min_size=1, max_size=4),
        st.sampled_from([1, 2, 4]),
        min_size=1,
    ),
)
def test_segmenter_matches_exhaustive_search(texts, frequencies):
    def expected_tokens(run: str) -> list[str]:
        return (
            [run]
            if run.isascii()
            else brute_force.segment_exhaustively(run, frequencies)
        )

    segmenter = Segmenter(
        pa.array(frequencies.keys()),
        pa.array(frequencies.values()),
        sum(frequencies.values()),
    )
    actual = segmenter.words(pa.array(texts, pa.list_(pa.string()))).to_pylist()
    assert actual == [
        [word for run in runs for word in expected_tokens(run)] for runs in texts
    ]


def test_segments_typical_reviews(spark, small_site):
    expected = [
        (review_id, words, len(words))
        for (review_id, _), words in tokenize_reviews(small_site).items()
    ]
    assert_same_rows(
        collect_sorted_rows(reviews.review_segmentation(spark, small_site)), expected
    )


def test_segmentation_and_word_clouds_with_broadcast_and_joined_lexicon(
    spark, odd_site, any_limits
):
    tokens_by_review = tokenize_reviews(odd_site)
    expected = [
        (review_id, words, len(words))
        for (review_id, _), words in tokens_by_review.items()
    ]
    assert_same_rows(
        collect_sorted_rows(reviews.review_segmentation(spark, odd_site)), expected
    )

    stop_words = {
        word for word, _, is_stop in read_rows(odd_site, "lexicon") if is_stop
    }
    counts = defaultdict(Counter)
    for (_, movie_id), words in tokens_by_review.items():
        if movie_id is not None:
            counts[movie_id].update(word for word in words if word not in stop_words)
    expected_clouds = [
        (movie_id, rank, word, int(count))
        for movie_id, rank, word, count in brute_force.build_top_k_lists(counts, 5, 0)
    ]
    assert_same_rows(
        collect_sorted_rows(reviews.review_word_cloud(spark, odd_site, k=5)),
        expected_clouds,
    )


def test_empty_lexicon_splits_chinese_text_into_characters(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, reviews=[(1, 1, 1, 5, NOON_UTC, "好看, OK")]
    )
    assert collect_sorted_rows(reviews.review_segmentation(spark, input_dir)) == [
        (1, ["好", "看", "ok"], 3)
    ]


def test_discovers_words_held_out_from_lexicon(spark, site):
    inputs = Inputs(spark, site)
    tokens_df = reviews.review_segmentation(spark, site).select("words").distinct()
    frequent_df = (
        tokens_df.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .filter("count >= 10")
    )
    held_out = sorted(
        row.word
        for row in frequent_df.collect()
        if len(row.word) > 1 and not row.word.isascii()
    )[::5]
    candidates_df = new_words.discover_new_words(
        inputs.reviews, inputs.lexicon.filter(~col("word").isin(held_out))
    )
    baseline = {row.word for row in reviews.review_new_words(spark, site).collect()}
    discovered = {row.word for row in candidates_df.collect()} - baseline
    assert len(held_out) > 30 and baseline.isdisjoint(
        row[0] for row in read_rows(site, "lexicon")
    )
    assert len(discovered.intersection(held_out)) >= 0.8 * max(
        len(held_out), len(discovered)
    )


def test_learned_word_is_single_token_and_duplicate_texts_add_no_words(spark, tmp_path):
    rng = random.Random(3)
    known_words = [chr(0x5000 + n) * 2 for n in range(40)]
    bodies = [
        "".join(rng.sample(known_words, 4))
        + "阿凡达"
        + "".join(rng.sample(known_words, 4))
        for _ in range(30)
    ]
    input_dir = write_input_tables(
        tmp_path,
        reviews=[
            (n, 1, 1, 5, NOON_UTC, body)
            for n, body in enumerate([*bodies, *["广告"] * 30, None])
        ],
        lexicon=[(word, 100, False) for word in known_words],
    )
    assert [
        (row.word, row.occurrences)
        for row in reviews.review_new_words(spark, input_dir).collect()
    ] == [("阿凡达", 30)]
    assert (
        "阿凡达"
        in reviews.review_segmentation(spark, input_dir, learn_words=True)
        .filter("review_id = 0")
        .first()
        .words
    )


def test_discovers_long_names_with_frequency_independent_of_threshold(spark, tmp_path):
    rng = random.Random(3)
    known_words = [chr(0x5000 + n) * 2 for n in range(60)]
    names = ["阿诺德施瓦辛格", "".join(chr(0x6000 + n) for n in range(19))]
    phrases = [
        known_words[n] + name + known_words[n + 30] for name in names for n in range(30)
    ]
    bodies = [
        "".join([*rng.sample(known_words, 3), phrase, *rng.sample(known_words, 3)])
        for phrase in phrases
    ]
    input_dir = write_input_tables(
        tmp_path,
        reviews=[
            (n, 1, 1, 5, NOON_UTC, body)
            for n, body in enumerate([*bodies, "哈" * 3000])
        ],
        lexicon=[(word, 100, False) for word in known_words],
    )
    # Each name occurs 30 times in 30 * (8 + 7) + 30 * (8 + 19) + 3000 tokens; scaled to the lexicon's 6,000, that is 43.
    for min_occurrences in (4, 20):
        discovered = reviews.review_new_words(
            spark, input_dir, min_occurrences
        ).collect()
        assert sorted(row[:3] for row in discovered) == sorted(
            (name, 43, 30) for name in names
        )
        assert [row.cohesion for row in discovered] == pytest.approx([1, 1])


def test_sentiment_classifies_held_out_reviews_from_text_only(spark, site):
    scored = reviews.review_sentiment(spark, site).collect()
    held_out = [row for row in scored if row.label is not None and not row.is_train]
    assert (
        sum((row.sentiment > 0.5) == row.label for row in held_out)
        >= 0.75 * len(held_out)
        > 0
    )
    bodies = {row[0]: row[-1] for row in read_rows(site, "reviews")}
    body_score_pairs = {(bodies[row.review_id], row.sentiment) for row in scored}
    assert len(body_score_pairs) == len(dict(body_score_pairs)) < len(scored)


def test_every_review_is_either_valid_or_quarantined(spark, odd_site, target):
    valid_ids = {
        row.review_id for row in reviews.load_reviews(spark, odd_site, target).collect()
    }
    quarantined = Warehouse(spark, target).read(tables.REVIEW_QUARANTINE).collect()
    all_ids = {row[0] for row in read_rows(odd_site, "reviews")}
    assert sorted([*valid_ids, *(row.review_id for row in quarantined)]) == sorted(
        all_ids
    )
    assert {row.reason for row in quarantined} == {"no_movie", "no_body", "blank_body"}


def test_review_analysis_matches_python_reference(spark, odd_site, empty_site, target):
    stop_words = {
        word for word, _, is_stop in read_rows(odd_site, "lexicon") if is_stop
    }
    tokens_by_review = {
        key[0]: [word for word in tokens if word not in stop_words]
        for key, tokens in tokenize_reviews(odd_site).items()
    }
    valid_reviews = reviews.load_reviews(spark, odd_site).collect()
    positive_texts, negative_texts = (
        [tokens_by_review[row.review_id] for row in valid_reviews if row.stars in stars]
        for stars in ((4, 5), (1, 2))
    )
    vocabulary = Counter(set(sum(positive_texts + negative_texts, [])))
    positive_counts, negative_counts = (
        Counter(sum(texts, [])) + vocabulary
        for texts in (positive_texts, negative_texts)
    )
    by_movie_and_polarity = defaultdict(list)
    for row in valid_reviews:
        tokens = tokens_by_review[row.review_id]
        likelihood_ratios = (
            Fraction(
                positive_counts[word] * negative_counts.total(),
                negative_counts[word] * positive_counts.total(),
            )
            for word in tokens
            if word in vocabulary
        )
        probability = 1 - 1 / (
            1
            + prod(
                likelihood_ratios,
                start=Fraction(len(positive_texts) + 1, len(negative_texts) + 1),
            )
        )
        by_movie_and_polarity[
            row.movie_id, "praise" if probability > 0.5 else "criticism"
        ].append((float(probability), tokens))
    expected = []
    for key, scored in by_movie_and_polarity.items():
        probabilities, texts = zip(*scored)
        counts = Counter(sum(texts, []))
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:5]
        aggregates = len(scored), counts.total(), sum(probabilities) / len(scored)
        expected.append(
            (*key, *aggregates, top_words, [counts[word] for word in top_words])
        )
    assert_same_rows(
        collect_sorted_rows(reviews.review_analysis(spark, odd_site, target, k=5)),
        expected,
    )
    assert Warehouse(spark, target).read(tables.REVIEW_SENTIMENT).count() == len(
        valid_reviews
    )
    assert reviews.review_analysis(spark, empty_site, target).count() == 0
