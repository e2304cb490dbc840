"""Dictionary-based maximum-likelihood word segmentation for text written without spaces."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_set,
    explode,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
)

from reelrank.functions.text import HAN_PATTERN, extract_text_runs
from reelrank.limits import BROADCAST_BYTES
from reelrank.operators.arrays import (
    groups,
    column_to_numpy,
    pack_matrix,
    ragged,
    concat_ranges,
    get_string_buffers,
)
from reelrank.operators.joins import lookup_join

# Segmentations whose log-likelihoods differ by less than this are treated as tied.
TIE_TOLERANCE = 1e-9
# Estimated memory overhead per dictionary entry, excluding its text.
ENTRY_BYTES = 64
# UTF-8 byte length of every matched Han character.
CHAR_BYTES = 3


class Segmenter:
    """Finds the segmentation that maximises the product of word frequencies, vectorised over a batch of texts.

    Out-of-vocabulary characters have frequency 1. ASCII runs are never split.
    """

    def __init__(self, words: pa.Array, frequencies: pa.Array, total_freq: float):
        is_han = pc.match_substring_regex(words, f"^{HAN_PATTERN}+$")
        self._words = words.filter(is_han).cast(pa.binary())
        self._weights = pa.array(
            np.log(column_to_numpy(frequencies.filter(is_han)) / total_freq)
        )
        self._unlisted = -np.log(total_freq)
        self._sizes = np.union1d(
            [1], column_to_numpy(pc.binary_length(self._words)) // CHAR_BYTES
        )[::-1]

    def words(self, texts: pa.Array) -> pa.Array:
        """Segment each list of runs into a list of words, reusing the same bytes with additional offsets."""
        text_offsets, runs = ragged(texts)
        run_offsets, data = get_string_buffers(runs)
        is_han = ~column_to_numpy(pc.string_is_ascii(runs))
        han_byte_lengths = np.diff(run_offsets)[is_han]
        han_byte_indices = concat_ranges(run_offsets[:-1][is_han], han_byte_lengths)
        starts = self._word_starts(
            data[han_byte_indices], han_byte_lengths // CHAR_BYTES
        )
        offsets = np.sort(
            np.concatenate((run_offsets, han_byte_indices[starts * CHAR_BYTES]))
        ).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, run_offsets[text_offsets]).astype(np.int32), words
        )

    def _word_starts(self, data: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
        """Return the character positions at which words start, excluding the first word of each run."""
        word_lengths = self._best_sizes(data, run_lengths)
        ends = np.cumsum(run_lengths)
        positions = ends - run_lengths
        starts = [np.empty(0, np.int64)]
        while len(positions):
            positions = positions + word_lengths[positions]
            positions, ends = positions[positions < ends], ends[positions < ends]
            starts.append(positions)
        return np.concatenate(starts)

    def _best_sizes(self, data: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
        """Return, for each position, the length of the first word in the best segmentation of the rest of its run.

        Uses backward dynamic programming over all runs at once. Ties go to the longer word.
        """
        num_chars = run_lengths.sum()
        log_probs = np.column_stack(
            [self._weights_of(data, length) for length in self._sizes]
        )
        best_scores = np.zeros(num_chars)
        word_lengths = np.empty(num_chars, np.int64)
        for remaining, positions in groups(
            np.repeat(np.cumsum(run_lengths), run_lengths) - np.arange(num_chars)
        ):
            suffix_scores = np.where(
                self._sizes < remaining,
                best_scores.take(positions[:, None] + self._sizes, mode="clip"),
                0.0,
            )
            scores = np.where(
                self._sizes <= remaining, log_probs[positions] + suffix_scores, -np.inf
            )
            best_scores[positions] = scores.max(axis=1)
            word_lengths[positions] = self._sizes[
                (scores >= best_scores[positions, None] - TIE_TOLERANCE).argmax(axis=1)
            ]
        return word_lengths

    def _weights_of(self, data: np.ndarray, length: int) -> np.ndarray:
        """Return the log-likelihood of the ``length``-character substring starting at each position."""
        windows = sliding_window_view(
            np.pad(data, (0, length * CHAR_BYTES)), length * CHAR_BYTES
        )[::CHAR_BYTES]
        log_probs = self._weights.take(
            pc.index_in(pack_matrix(windows).cast(pa.binary()), self._words)
        )
        return column_to_numpy(
            log_probs.fill_null(self._unlisted if length == 1 else -np.inf)
        )[:-1]


def segment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each ``body`` and add the result as a ``words`` column.

    A dictionary within the broadcast limit is broadcast. A larger one is joined with the substrings
    of the texts, so that each text is paired with only the entries it could match.
    """
    spark = texts.sparkSession
    total_freq, lexicon_bytes, max_word_length = lexicon.agg(
        F.sum(col("freq").cast("double")),
        F.sum(octet_length("word") + ENTRY_BYTES),
        F.max(F.length("word")),
    ).first()
    if lexicon_bytes and lexicon_bytes > BROADCAST_BYTES.of(spark):
        return _segment_by_join(texts, lexicon, total_freq, max_word_length)
    broadcast_lexicon = spark.sparkContext.broadcast(
        [column.combine_chunks() for column in lexicon.select("word", "freq").toArrow()]
    )

    @arrow_udf("array<string>")
    def segment_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            Segmenter(*broadcast_lexicon.value, total_freq or 1.0).words, batches
        )

    # Mark the UDF nondeterministic, or the optimizer copies it into filters and segments every text twice.
    return texts.withColumn(
        "words", segment_udf.asNondeterministic()(extract_text_runs("body"))
    )


def _segment_by_join(
    texts: DataFrame, lexicon: DataFrame, total_freq: float, max_word_length: int
) -> DataFrame:
    runs = (
        texts.select("body")
        .distinct()
        .select("body", extract_text_runs("body").alias("runs"))
    )
    lookaheads = regexp_extract_all(
        array_join("runs", " "), lit(rf"(?=([^\x00-\x7f]{{1,{max_word_length}}}))"), 1
    )
    substrings = (
        runs.select(
            sha2("body", 256).alias("digest"),
            explode(array_distinct(lookaheads)).alias("ahead"),
        )
        .withColumn("length", explode(sequence(lit(1), F.length("ahead"))))
        .select("digest", left("ahead", "length").alias("word"))
    )
    entries = lookup_join(substrings, lexicon.select("word", "freq"), "word").groupBy(
        "digest"
    )
    entries = entries.agg(collect_set(struct("word", "freq")).alias("entries"))

    @arrow_udf("array<string>")
    def segment_udf(runs: pa.Array, matched_entries: pa.Array) -> pa.Array:
        return Segmenter(*ragged(matched_entries)[1].flatten(), total_freq).words(runs)

    texts_with_entries = lookup_join(
        texts.withColumn("digest", sha2("body", 256)), entries, "digest", "left"
    )
    return texts_with_entries.select(
        *texts.columns,
        segment_udf.asNondeterministic()(extract_text_runs("body"), "entries").alias(
            "words"
        ),
    )
