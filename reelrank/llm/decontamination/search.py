"""Search texts for benchmark items: retrieve candidates by latent cosine similarity, then verify them word by word."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reelrank.llm.decontamination.passages import PASSAGE_WORDS, Passages
from reelrank.llm.words import WordBatch, plain_words

# An item with no answer is treated as a completion task, with this many trailing words as its answer.
ANSWER_WORDS = 4
LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("cosine", pa.float64()),
        ("lcs_share", pa.float64()),
        ("has_answer", pa.bool_()),
        ("span_start", pa.int64()),
        ("span_end", pa.int64()),
    ]
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting candidate passages and for confirming a candidate as a leak."""

    # Minimum latent cosine similarity to an item passage, and minimum projection onto its vector relative to its norm.
    # The coverage check stops a single rare word, whose vector has the same direction, from producing a candidate.
    cosine: float = 0.4
    coverage: float = 0.25
    # Minimum fraction of the item's words matched in order, without and with the answer present.
    lcs_share: float = 0.65
    lcs_share_with_answer: float = 0.4


class BenchmarkIndex:
    """Search index for one block of benchmark items, storing their word hashes and latent passage vectors."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: pd.Index,
        term_vectors: np.ndarray,
        thresholds: LeakThresholds,
    ):
        self.vocabulary = vocabulary
        self.term_vectors = term_vectors.astype(np.float32)
        self.thresholds = thresholds
        words, answers = (
            plain_words(items[col_name].combine_chunks())
            for col_name in ("text", "answer")
        )
        self.ids = items["item_id"].to_pylist()
        self.words = _split_hashes_by_text(words)
        self.answers = [
            answer or item_words[-ANSWER_WORDS:]
            for answer, item_words in zip(_split_hashes_by_text(answers), self.words)
        ]
        passages = Passages.cut(words, vocabulary)
        vectors = passages.times(self.term_vectors, slice(None))
        self.lengths = np.maximum(
            np.linalg.norm(vectors, axis=1), np.finfo(np.float32).tiny
        )
        self.directions = np.ascontiguousarray((vectors / self.lengths[:, None]).T)
        self.items = passages.texts
        self.places = passages.first_words - words.offsets[passages.texts]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match for every item that it leaks."""
        words = plain_words(texts)
        leaks_by_text = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, cosine in self._candidates(words):
            best_share = leaks_by_text[text_idx].get(item_idx, {}).get("lcs_share", 0)
            if (
                best_share < 1
                and (leak := self._checked(words, text_idx, item_idx, start))
                and leak["lcs_share"] > best_share
            ):
                leaks_by_text[text_idx][item_idx] = {**leak, "cosine": cosine}
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_text], pa.list_(LEAK_TYPE)
        )

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int, int, float]]:
        """Yield each candidate's text index, item index, estimated start word and passage cosine similarity."""
        passages = Passages.cut(words, self.vocabulary)
        for passage_slice in passages.in_runs():
            vectors = passages.times(self.term_vectors, passage_slice)
            projections = vectors @ self.directions
            rows, queries = np.divmod(
                np.flatnonzero(projections > self.thresholds.coverage * self.lengths),
                projections.shape[1],
            )
            cosines = projections[rows, queries] / np.linalg.norm(vectors, axis=1)[rows]
            is_similar = cosines >= self.thresholds.cosine
            rows = rows[is_similar] + passage_slice.start
            queries = queries[is_similar]
            starts = passages.first_words[rows] - self.places[queries]
            columns = (
                passages.texts[rows],
                self.items[queries],
                starts,
                cosines[is_similar],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _checked(
        self, words: WordBatch, text_idx: int, item_idx: int, start: int
    ) -> dict | None:
        """Verify the candidate near ``start`` and return the leak, or None if it is below the threshold.

        The search window is padded on both sides to allow for an inexact start and for inserted words.
        """
        item_words = self.words[item_idx]
        padding = PASSAGE_WORDS + len(item_words) // 4
        window_start = max(start - padding, words.offsets[text_idx])
        window = words.hashes[
            window_start : min(
                start + len(item_words) + padding, words.offsets[text_idx + 1]
            )
        ].tolist()
        match_indices = longest_common_subsequence(item_words, window)
        lcs_share = len(match_indices) / len(item_words)
        has_answer = _contains_sublist(window, self.answers[item_idx])
        if lcs_share < (
            self.thresholds.lcs_share_with_answer
            if has_answer
            else self.thresholds.lcs_share
        ):
            return None
        leak = {
            "item_id": self.ids[item_idx],
            "lcs_share": lcs_share,
            "has_answer": has_answer,
        }
        leak["span_start"], leak["span_end"] = words.character_span(
            text_idx, window_start + match_indices[0], window_start + match_indices[-1]
        )
        return leak


def longest_common_subsequence(
    pattern: Sequence[int], window: Sequence[int]
) -> list[int]:
    """Return the indices in ``window`` of a longest common subsequence with ``pattern``.

    Uses the bit-parallel algorithm (Hyyro, 2004): each column of the dynamic programming table is one integer,
    whose zero bits mark where the LCS length increases.
    """
    match_masks = {}
    full_mask = (1 << len(pattern)) - 1
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    columns = [full_mask]
    for word in window:
        match_bits = columns[-1] & match_masks.get(word, 0)
        columns.append(
            (columns[-1] + match_bits | columns[-1] - match_bits) & full_mask
        )

    match_indices, pattern_end = [], len(pattern)
    window_end = next(
        i
        for i in range(len(columns))
        if columns[i].bit_count() == columns[-1].bit_count()
    )
    while pattern_end and window_end:
        if pattern[pattern_end - 1] == window[window_end - 1]:
            pattern_end = pattern_end - 1
            window_end = window_end - 1
            match_indices.append(window_end)
        elif columns[window_end] >> pattern_end - 1 & 1:
            pattern_end -= 1
        else:
            window_end -= 1
    return match_indices[::-1]


def _contains_sublist(window: list[int], sublist: list[int]) -> bool:
    return any(
        window[i : i + len(sublist)] == sublist
        for i, word in enumerate(window)
        if word == sublist[0]
    )


def _split_hashes_by_text(words: WordBatch) -> list[list[int]]:
    return [hashes.tolist() for hashes in np.split(words.hashes, words.offsets[1:-1])]
