"""Normalisation and tokenization of tags, titles and review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
)

HAN_PATTERN = "[\u4e00-\u9fff]"
_ALNUM_PATTERN = "[a-z0-9]"

# The only two non-ASCII characters whose lowercase form contains an ASCII letter: dotted I and the Kelvin sign.
_LOWERCASES_TO_ASCII_PATTERN = "[\u0130\u212a]"


def normalise_tag(tag_col: str) -> Column:
    """Lowercase a tag and collapse and trim its whitespace. Return null if the result is empty."""
    return nullif(trim(regexp_replace(lower(tag_col), r"\s+", " ")), lit(""))


def normalise_whitespace(text_col: str) -> Column:
    """Collapse each run of whitespace, including the ideographic space, to a single space and trim the result."""
    return trim(regexp_replace(text_col, "[\\s\u3000]+", " "))


def extract_release_year(title_col: str) -> Column:
    """Extract the year in parentheses at the end of a title, or null if there is none."""
    return regexp_extract(title_col, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def extract_text_runs(text_col: str) -> Column:
    """Extract lowercased ASCII alphanumeric runs and runs of Han characters, in order of appearance."""
    return _extract_matches(text_col, f"({_ALNUM_PATTERN}+|{HAN_PATTERN}+)")


def extract_bigram_terms(text_col: str) -> Column:
    """Tokenize without a dictionary into ASCII words, overlapping Han bigrams and isolated Han characters."""
    return _extract_matches(
        text_col,
        f"(?=({HAN_PATTERN}{HAN_PATTERN}|(?<!{_ALNUM_PATTERN}){_ALNUM_PATTERN}+|(?<!{HAN_PATTERN}){HAN_PATTERN}))",
    )


def _extract_matches(text_col: str, pattern: str) -> Column:
    text = lower(
        regexp_replace(coalesce(text_col, lit("")), _LOWERCASES_TO_ASCII_PATTERN, " ")
    )
    return regexp_extract_all(text, lit(pattern), 1)
