"""Four ways to parse a pipe-delimited genre string such as ``Action|Sci-Fi``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    coalesce,
    lit,
    lower,
    replace,
    rtrim,
    split,
    trim,
    when,
)

# Genres that have their own chart on the site.
CHART_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

# Placeholder that the catalogue uses for a movie with no genre.
NO_GENRE = "(no genres listed)"


def parse_genre_names(genres_col: str) -> Column:
    """Return the distinct genre names, trimmed and lowercased."""
    names = split(trim(lower(_coalesce_empty(genres_col))), r" *\| *")
    return array_except(names, lit(["", NO_GENRE]))


def match_genres(genres_col: str, genre_names: Sequence[str]) -> Column:
    """Return the ``genre_names`` found by case-insensitive substring match, so ``War`` matches ``Postwar``."""
    text = lower(genres_col)
    return array_compact(
        array(
            *(
                when(text.contains(name.lower()), name)
                for name in dict.fromkeys(genre_names)
            )
        )
    )


def extract_genre_terms(genres_col: str) -> Column:
    """Split the string into lowercase words, keeping duplicates and ignoring the no-genre placeholder."""
    text = replace(lower(_coalesce_empty(genres_col)), lit(NO_GENRE))
    return array_remove(split(text, r"[|\s]"), "")


def tokenize_genres(genres_col: str) -> Column:
    """Lowercase and split on every delimiter like a basic tokenizer, dropping only trailing empty tokens."""
    text = rtrim(lower(_coalesce_empty(genres_col)), lit("| \t\n\v\f\r"))
    return when(text != "", split(text, r"[|\s]")).otherwise(array())


def _coalesce_empty(genres_col: str) -> Column:
    return coalesce(genres_col, lit(""))
