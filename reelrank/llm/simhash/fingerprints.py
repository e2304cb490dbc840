"""64-bit SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from reelrank.llm.words import WordBatch, lengths_to_offsets, split_on_whitespace
from reelrank.operators.arrays import concat_ranges

HASH_SEED = 42
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes."""
    words = split_on_whitespace(texts)
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    joined, byte_offsets = _join_with_spaces(words)
    ends = (
        byte_offsets[
            np.minimum(first_words + shingle_words, words.offsets[text_idx + 1])
        ]
        - 1
    )
    shingles = map(
        joined.__getitem__,
        map(slice, byte_offsets[first_words].tolist(), ends.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_words),
    )

    # Building a histogram per byte, rather than counting each bit, takes eight passes instead of 64.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _join_with_spaces(words: WordBatch) -> tuple[bytes, np.ndarray]:
    """Return the words joined by single spaces and their byte offsets, so that each shingle is a contiguous slice."""
    joined = b" ".join(words.data.split())
    return joined, lengths_to_offsets(words.ends - words.starts + 1)
