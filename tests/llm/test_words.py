"""Test word splitting against a Python reference implementation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.words import plain_words, chunk_texts, split_on_whitespace

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉ好😀\x00\u00a0—, \n\t", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_whitespace_split_matches_python_and_hashes_are_one_to_one(texts):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    actual = [
        words.spelled(*bounds) for bounds in zip(words.offsets[:-1], words.offsets[1:])
    ]
    assert actual == [(text or "").encode().lower().split() for text in texts]
    tokens = words.spelled(0, len(words.starts))
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_plain_word_spans_match_regex(texts):
    words = plain_words(pa.array(texts, pa.string()))
    for text_index, text in enumerate(texts):
        spans = [
            words.character_span(text_index, word_index, word_index)
            for word_index in range(*words.offsets[text_index : text_index + 2])
        ]
        assert spans == [
            match.span() for match in re.finditer("[aAbÉ好😀]+", text or "")
        ]


def test_chunking_never_splits_a_text():
    texts = ["a" * 30, None, "b", "c" * 5, "d" * 5, ""]
    chunks = [chunk.to_pylist() for chunk in chunk_texts(pa.array(texts), limit=8)]
    assert len(chunks) > 2 and sum(chunks, []) == [text or "" for text in texts]
