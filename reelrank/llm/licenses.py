"""License notice detection: MinHash LSH retrieves candidate templates, and exact containment verifies them.

Each text is split into overlapping windows of word shingles, twice as long as the templates, so that any
occurrence lies entirely within one window. This gives a lower bound on that window's Jaccard similarity, and the
LSH bands are chosen so that even a window at this bound collides with its template with the requested probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from reelrank.limits import BROADCAST_BYTES
from reelrank.llm.license_notices import LICENSE_TEMPLATES
from reelrank.llm.words import WordBatch, lengths_to_offsets, plain_words, make_text_udf
from reelrank.operators.arrays import (
    GOLDEN_RATIO,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
COLLISION_PROBABILITY = 0.9999
# Maximum total number of hash functions for multi-row bands. Single-row bands use as many as they need.
HASH_BUDGET = 256
MIN_STRIDE = 8
PREFILTER_BITS = 20
MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("containment", pa.float64()),
        ("span_start", pa.int64()),
        ("span_end", pa.int64()),
    ]
)


@dataclass(frozen=True)
class Bands:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values agree in any of ``count`` bands."""

    count: int
    rows: int

    @classmethod
    def guaranteeing(cls, similarity: float, probability: float) -> "Bands":
        """Return the most selective bands within the hash budget that reach ``probability`` at ``similarity``."""

        def required_bands(rows: int) -> int:
            return math.ceil(math.log1p(-probability) / math.log1p(-(similarity**rows)))

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= HASH_BUDGET:
            rows += 1
        return cls(required_bands(rows), rows)

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    probability: float = COLLISION_PROBABILITY,
) -> DataFrame:
    """Return one row per notice in ``text``: ``doc_id``, ``license``, ``containment``, ``span_start``, ``span_end``.

    ``templates`` pairs a license with a notice of at least three words. A window matches if it contains at least
    ``min_containment`` of a template's distinct shingles, ignoring case and punctuation. Spans are zero-based code
    point offsets. Overlapping matches are resolved by highest containment, then longest span, then license name.

    A document with no notice, including a null or empty one, yields one row with its id and nulls. Texts are never
    truncated, duplicate rows yield duplicate matches, other columns are ignored, and empty input yields no rows.
    """
    index = TemplateIndex(templates, min_containment, probability)
    if index.nbytes > BROADCAST_BYTES.of(docs.sparkSession):
        raise ValueError(
            f"the templates exceed {BROADCAST_BYTES.name}; scan for them in several calls"
        )
    return_type = "array<struct<license: string, containment: double, span_start: long, span_end: long>>"
    matches = docs.select(
        "doc_id", make_text_udf(index.matches, return_type)("text").alias("matches")
    )
    return matches.select("doc_id", inline_outer("matches"))


class TemplateIndex:
    """An LSH index of templates, grouped by length so that each group has its own window size and bands."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        probability: float,
    ):
        words = plain_words(pa.array([notice for _, notice in templates], pa.string()))
        if (words.counts < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        bounds = list(zip(words.offsets[:-1], words.offsets[1:]))
        self.licenses = [name for name, _ in templates]
        self.min_containment = min_containment
        self.shingles = [
            frozenset(_build_shingles(words.spelled(*bound))) for bound in bounds
        ]
        by_stride = defaultdict(dict)
        hashes = _hash_shingles(words)
        for template_id, (start, end) in enumerate(bounds):
            template_hashes = hashes[start : end - SHINGLE_WORDS + 1]
            by_stride[max(MIN_STRIDE, 1 << (len(template_hashes) - 1).bit_length())][
                template_id
            ] = np.unique(template_hashes)
        self.groups = [
            _LshBandTable(stride, group, min_containment, probability)
            for stride, group in by_stride.items()
        ]
        self.nbytes = SHINGLE_WORDS * len(words.data) + sum(
            2 * group.keys.nbytes for group in self.groups
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        matches_by_text = [[] for _ in range(len(texts))]
        hashes = _hash_shingles(words)
        for group in self.groups:
            for text_id, start, template_id in group.candidates(words, hashes):
                end = min(
                    start + 2 * group.stride + SHINGLE_WORDS - 1,
                    words.offsets[text_id + 1],
                )
                matches_by_text[text_id].extend(
                    self._verified(words, text_id, start, end, template_id)
                )
        return pa.array(
            [_drop_overlapping_matches(matches) for matches in matches_by_text],
            pa.list_(MATCH_TYPE),
        )

    def _verified(
        self, words: WordBatch, text_id: int, start: int, end: int, template_id: int
    ) -> Iterator[dict]:
        """Yield a match if the window meets the containment threshold, comparing actual words rather than hashes."""
        template_shingles = self.shingles[template_id]
        window = _build_shingles(words.spelled(start, end))
        shared = [
            (start + offset, shingle)
            for offset, shingle in enumerate(window)
            if shingle in template_shingles
        ]
        containment = len(template_shingles.intersection(window)) / len(
            template_shingles
        )
        if containment >= self.min_containment:
            first, last = _shortest_covering_span(shared)
            span = words.character_span(text_id, first, last + SHINGLE_WORDS - 1)
            yield dict(
                zip(
                    MATCH_TYPE.names,
                    (self.licenses[template_id], containment, *span),
                    strict=True,
                )
            )


class _LshBandTable:
    """LSH band keys for templates with at most ``stride`` shingles, built from their distinct shingle hashes."""

    def __init__(
        self,
        stride: int,
        templates: dict[int, np.ndarray],
        min_containment: float,
        probability: float,
    ):
        sizes = np.array([len(hashes) for hashes in templates.values()])
        min_overlap = np.ceil(np.round(min_containment * sizes, 9))
        self.stride = stride
        self.least_similarity = float(
            (min_overlap / (2 * stride + sizes - min_overlap)).min()
        )
        self.bands = Bands.guaranteeing(self.least_similarity, probability)
        blocks = np.stack(
            [np.resize(hashes, stride) for hashes in templates.values()], axis=1
        )
        keys = np.stack(list(self._band_keys(blocks, np.arange(len(templates)))))
        order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, order, axis=1)
        self.templates = np.array(list(templates))[order]

    def candidates(
        self, words: WordBatch, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start word index, template index) for each window and template that share a band key."""
        shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
        block_counts = -(-shingle_counts // self.stride)
        text_ids = offsets_to_row_indices(lengths_to_offsets(block_counts))
        starts = words.offsets[text_ids] + self.stride * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )
        last_shingles = (words.offsets[:-1] + shingle_counts - 1)[text_ids]
        # Pad each text's last block with its last shingle, which leaves the MinHash values unchanged.
        blocks = hashes[
            np.minimum(starts + np.arange(self.stride)[:, None], last_shingles)
        ]
        next_block = np.arange(len(starts)) + (starts + self.stride <= last_shingles)

        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[self.keys % len(prefilter)] = True
        pairs = []
        for keys, template_keys, template_ids in zip(
            self._band_keys(blocks, next_block), self.keys, self.templates
        ):
            windows = np.flatnonzero(prefilter[keys & len(prefilter) - 1])
            low, high = (
                np.searchsorted(template_keys, keys[windows], side)
                for side in ("left", "right")
            )
            pairs.append(
                template_ids[concat_ranges(low, high - low)] * len(starts)
                + np.repeat(windows, high - low)
            )
        template_ids, windows = np.divmod(
            np.unique(np.concatenate(pairs)), max(1, len(starts))
        )
        return zip(
            text_ids[windows].tolist(), starts[windows].tolist(), template_ids.tolist()
        )

    def _band_keys(
        self, blocks: np.ndarray, next_block: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the window keys for each band. Window ``i`` covers columns ``i`` and ``next_block[i]`` of ``blocks``."""
        hash_params = np.random.default_rng(self.stride).integers(
            1 << 32, size=(self.bands.count, self.bands.rows, 2)
        )
        for band in hash_params.astype(np.uint32):
            keys = np.zeros(blocks.shape[1], np.uint32)
            for mask, multiplier in band:
                min_hashes = ((blocks ^ mask) * (multiplier | 1)).min(axis=0)
                keys = keys * (multiplier | 1) + np.minimum(
                    min_hashes, min_hashes[next_block]
                )
            yield keys


def _build_shingles(words: list[bytes]) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[shift:] for shift in range(SHINGLE_WORDS))))


def _hash_shingles(words: WordBatch) -> np.ndarray:
    """Return a 32-bit hash of the shingle starting at each word. Hashes that cross a text boundary are invalid."""
    hashes = np.zeros(len(words.starts), np.uint64)
    for shift in range(SHINGLE_WORDS):
        hashes = hashes * GOLDEN_RATIO + np.roll(words.hashes.view(np.uint64), -shift)
    return splitmix64(hashes).astype(np.uint32)


def _shortest_covering_span(occurrences: list[tuple[int, tuple]]) -> tuple[int, int]:
    """Return the first and last position of the shortest span that contains every distinct shingle."""
    num_distinct = len({shingle for _, shingle in occurrences})
    last_seen = {}
    spans = []
    for position, shingle in occurrences:
        last_seen[shingle] = position
        if len(last_seen) == num_distinct:
            spans.append((min(last_seen.values()), position))
    return min(spans, key=lambda span: span[1] - span[0])


def _drop_overlapping_matches(matches: list[dict]) -> list[dict]:
    covered = bytearray(max((match["span_end"] for match in matches), default=0))
    selected = []
    for match in sorted(
        matches,
        key=lambda m: (
            -m["containment"],
            m["span_start"] - m["span_end"],
            m["license"],
        ),
    ):
        start = match["span_start"]
        end = match["span_end"]
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            selected.append(match)
    return sorted(selected, key=lambda match: match["span_start"])
