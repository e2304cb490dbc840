"""Vectorised tokenisation of text batches within a task, without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelrank.operators.arrays import (
    GOLDEN_RATIO,
    column_to_numpy,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# Target bytes of text that a task processes at once. A longer text is never split across chunks.
TEXT_CHUNK_BYTES = 1 << 20

NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)
# UTF-8 prefixes of Latin-1 symbols (two-byte sequences) and of general and CJK punctuation (three-byte sequences).
LATIN_SYMBOL_LEAD_BYTE = 0xC2
WIDE_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenised texts, stored as offsets into one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans words ``offsets[t]:offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends - self.starts)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, reading them in eight-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = splitmix64(
            blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[starts[span_indices] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            span_indices,
            splitmix64(
                splitmix64(tail_blocks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO
            ),
        )
        return hashes.view(np.int64)

    def spelled(self, first_word: int, end_word: int) -> list[bytes]:
        """Return the bytes of each word from ``first_word`` up to, but excluding, ``end_word``."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[first_word:end_word].tolist(),
                self.ends[first_word:end_word].tolist(),
            )
        ]

    def character_span(
        self, text_index: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the zero-based code point span of ``first_word`` through ``last_word`` within their text."""
        byte_offsets = np.array(
            [
                self.text_starts[text_index],
                self.starts[first_word],
                self.ends[last_word],
            ]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
        ).tolist()
        return start - text_start, end - text_start

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)


def split_on_whitespace(texts: pa.Array) -> WordBatch:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    data, text_starts = _concat_texts(pc.ascii_lower(texts))
    return _words(
        data, text_starts, np.frombuffer(data.translate(NON_WHITESPACE_TABLE), bool)
    )


def plain_words(texts: pa.Array) -> WordBatch:
    """Tokenise into lowercase alphanumeric runs, ignoring punctuation and whitespace. Null texts produce no words."""
    data, text_starts = _concat_texts(pc.utf8_lower(texts))
    word_mask = np.frombuffer(data.translate(ALPHANUMERIC_TABLE), bool).copy()
    byte_values = np.frombuffer(data, np.uint8)
    lead_offsets = np.flatnonzero(byte_values >= LATIN_SYMBOL_LEAD_BYTE)
    is_wide_punctuation = np.isin(
        byte_values[lead_offsets].astype(np.int32) << 8 | byte_values[lead_offsets + 1],
        WIDE_PUNCTUATION_PREFIXES,
    )
    word_mask[
        lead_offsets[byte_values[lead_offsets] == LATIN_SYMBOL_LEAD_BYTE, None]
        + np.arange(2)
    ] = False
    word_mask[lead_offsets[is_wide_punctuation, None] + np.arange(3)] = False
    return _words(data, text_starts, word_mask)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes``, excluding each slice's last item, sum to less than ``limit``."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def chunk_texts(texts: pa.Array, limit: int = TEXT_CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a text column into chunks of about ``limit`` bytes, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return (
        texts[row_slice]
        for row_slice in slice_by_size(
            column_to_numpy(pc.binary_length(texts)) + 1, limit
        )
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Iterate over the ``text`` column of ``batches`` in chunks of about ``limit`` bytes."""
    return (chunk for batch in batches for chunk in chunk_texts(batch["text"], limit))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = TEXT_CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts, limit)])

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the expensive call in downstream filters.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one buffer, along with their start offsets.

    Each text is preceded by a space, and the buffer is padded so that eight-byte reads stay in bounds.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    return (
        b" ".join([b"", *texts.to_pylist(), b" " * 8]),
        lengths_to_offsets(column_to_numpy(pc.binary_length(texts)) + 1) + 1,
    )


def _words(data: bytes, text_starts: np.ndarray, word_mask: np.ndarray) -> WordBatch:
    starts, ends = (
        (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return WordBatch(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )
