"""Text quality metrics, as column expressions over a non-null text or its array of words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(concat_ws("", words))


def n_symbols(text: Column) -> Column:
    """Count the characters that are typical of markup and spam."""
    return regexp_count(text, lit(SYMBOL_PATTERN))


def n_capitals(text: Column) -> Column:
    """Count the uppercase letters in any script."""
    return regexp_count(text, lit(r"\p{Lu}"))


def n_digits(text: Column) -> Column:
    """Count the ASCII digits."""
    return regexp_count(text, lit("[0-9]"))


def n_lines(text: Column) -> Column:
    """Count the non-blank lines."""
    return size(_non_blank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return bind_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def n_repeat_words(words: Column) -> Column:
    """Count the words covered by any eight-word window that occurs more than once, including its first occurrence.

    Most texts have no repeats, which distinct window hashes prove. Only the rest have their windows built and compared.
    """

    def count_repeats(words: Column) -> Column:
        all_unique = bind_once(
            _hash_windows(words),
            lambda hashes: size(array_distinct(hashes)) == size(hashes),
        )
        return when(all_unique, 0).otherwise(
            bind_once(
                _duplicate_positions(_sliding_windows(words)), _count_covered_words
            )
        )

    return bind_once(words, count_repeats)


TEXT_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_characters": F.length,
    "n_symbols": n_symbols,
    "n_capitals": n_capitals,
    "n_digits": n_digits,
    "n_lines": n_lines,
    "n_dup_lines": n_dup_lines,
}
WORD_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": size,
    "word_chars": word_chars,
    "n_repeat_words": n_repeat_words,
}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Referenced inside a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _sliding_windows(words: Column) -> Column:
    def build_window(first_word: Column, index: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the entire word array for every window.
        return concat_ws(
            " ",
            first_word,
            *(get(words, index + offset) for offset in range(1, REPEAT_WINDOW))
        )

    return transform(
        F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))),
        build_window,
    )


def _hash_windows(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Hash each window of ``width`` words by combining the hashes of its halves. ``width`` must be a power of two."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    half = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        num_windows = greatest(size(half_hashes) - half, lit(0))
        left_hashes = F.slice(half_hashes, 1, num_windows)
        right_hashes = F.slice(half_hashes, half + 1, num_windows)
        return zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: left.bitwiseXOR(shiftleft(right, half)),
        )

    return bind_once(_hash_windows(words, half), combine_halves)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _duplicate_positions(values: Column) -> Column:
    """Return the ascending indices of values that occur more than once, found by sorting and comparing neighbours."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["value"] == prev_entry["value"]) | (
                entry["value"] == next_entry["value"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    indexed = transform(
        values, lambda value, index: struct(value.alias("value"), index.alias("place"))
    )
    return bind_once(sort_array(indexed), find_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``. Each is clipped at the next start; the last counts in full."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
