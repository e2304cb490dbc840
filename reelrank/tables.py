"""Schemas, keys and sort orders of all tables that the jobs read or write."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` identifies a row for upserts. Each entry of ``layouts`` is a sort order (``-name`` for
    descending) in which one copy is stored, so that a filter on its first column skips most files.
    ``long_rows`` marks a table with unbounded array columns.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    layouts: tuple[tuple[str, ...], ...] = ()
    long_rows: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the declared columns, or raise a :class:`SchemaError` listing every mismatch."""
        actual_types = {field.name: field.dataType for field in rows.schema}
        errors = []
        for field in self.schema:
            if field.name not in actual_types:
                errors.append(f"column {field.name} is missing")
            elif not _is_compatible_type(actual_types[field.name], field.dataType):
                errors.append(
                    f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
                )
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return rows.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )


_INTEGER_WIDENING_ORDER = (ByteType(), ShortType(), IntegerType(), LongType())


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if actual in _INTEGER_WIDENING_ORDER and expected in _INTEGER_WIDENING_ORDER:
        return _INTEGER_WIDENING_ORDER.index(actual) <= _INTEGER_WIDENING_ORDER.index(
            expected
        )
    if isinstance(expected, DoubleType):
        return isinstance(actual, NumericType)
    if isinstance(expected, TimestampType):
        return isinstance(actual, (TimestampType, TimestampNTZType))
    return actual.simpleString() == expected.simpleString()


# In a recommendation list, ``rating`` is the ranking score: a mean rating, cosine similarity or predicted rating.
_RECOMMENDATIONS_DDL = "recommendations array<struct<movie_id: bigint, rating: double>>"
_RATING_DDL = "user_id bigint, movie_id bigint, rating double, ts int"
_REVIEW_DDL = "review_id bigint, movie_id bigint, user_id bigint, stars int, posted_at timestamp, body string"
_LINE_DDL = "line_id bigint, file_name string, line_no bigint, line string"
_BY_USER = ("user_id",)
_BY_MOVIE = ("movie_id",)
_BY_USER_AND_MOVIE = ("user_id", "movie_id")

# Base tables
MOVIE = Table(
    "Movie", "movie_id bigint, title string, genres string", _BY_MOVIE, (_BY_MOVIE,)
)
RATING = Table("Rating", _RATING_DDL, layouts=(_BY_USER, _BY_MOVIE))
TAG = Table(
    "Tag",
    "user_id bigint, movie_id bigint, tag string, ts int",
    layouts=(_BY_USER, _BY_MOVIE),
)
REVIEW = Table("Review", _REVIEW_DDL)
LEXICON = Table("Lexicon", "word string, freq bigint, is_stop boolean")
USER_VECTOR = Table("UserVector", "user_id bigint, features array<double>")
MOVIE_VECTOR = Table("MovieVector", "movie_id bigint, features array<double>")
PAGE_REQUEST = Table(
    "PageRequest",
    "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
)

# Raw, cleaned and quarantine tables
MOVIE_LINE = Table("MovieLine", _LINE_DDL)
RATING_LINE = Table("RatingLine", _LINE_DDL)
TAG_LINE = Table("TagLine", _LINE_DDL)
ACCEPTED_MOVIE = Table("AcceptedMovie", MOVIE.ddl)
ACCEPTED_RATING = Table("AcceptedRating", RATING.ddl)
ACCEPTED_TAG = Table("AcceptedTag", TAG.ddl)
LINE_QUARANTINE = Table("LineQuarantine", f"kind string, {_LINE_DDL}, reason string")
RECORD_QUARANTINE = Table(
    "RecordQuarantine",
    "file_name string, user_id string, movie_id string, rating string, ts string",
)
USABLE_RATING = Table("UsableRating", _RATING_DDL)
RATING_QUARANTINE = Table("RatingQuarantine", f"{_RATING_DDL}, reason string")
CURRENT_RATING = Table("CurrentRating", _RATING_DDL, _BY_USER_AND_MOVIE)
LATEST_RATING = Table(
    "LatestRating", f"{_RATING_DDL}, times_rated bigint", _BY_USER_AND_MOVIE
)
CLEAN_REVIEW = Table("CleanReview", f"{_REVIEW_DDL}, copies bigint")
REVIEW_QUARANTINE = Table(
    "ReviewQuarantine", f"{_REVIEW_DDL}, copies bigint, reason string"
)
REVIEW_SENTIMENT = Table(
    "ReviewSentiment",
    "review_id bigint, movie_id bigint, words array<string>, sentiment double, side string",
)

# Statistics
HOT_MOVIE = Table(
    "HotMovie", "movie_id bigint, count bigint", layouts=(("-count", "movie_id"),)
)
HOT_MOVIE_MONTH = Table(
    "HotMovieMonth",
    "movie_id bigint, count bigint, yearmonth int",
    key=("movie_id", "yearmonth"),
    layouts=(("-yearmonth", "-count", "movie_id"),),
)
TOP_MOVIE = Table("TopMovie", "movie_id bigint, avg double")
TOP_MOVIE_GENRES = Table("TopMovieGenres", f"genre string, {_RECOMMENDATIONS_DDL}")
TOP_HOT_MOVIE = Table(
    "TopHotMovie", "movie_id bigint, count bigint, avg double, title string", _BY_MOVIE
)
MOVIE_TOTAL = Table(
    "MovieTotal",
    "movie_id bigint, count bigint, rated bigint, total double, added bigint, avg double",
    _BY_MOVIE,
)
WEEK_COUNT = Table(
    "WeekCount",
    "window_start date, movie_id bigint, count bigint",
    ("window_start", "movie_id"),
)
TRENDING_MOVIE = Table(
    "TrendingMovie", "window_start date, pos int, movie_id bigint, count bigint"
)

# Recommendations and models
MOVIE_CONTENT_RECS = Table(
    "MovieContentRecs", f"movie_id bigint, {_RECOMMENDATIONS_DDL}", long_rows=True
)
MOVIE_TAG_RECS = Table(
    "MovieTagRecs", f"movie_id bigint, {_RECOMMENDATIONS_DDL}", long_rows=True
)
MOVIE_RECS = Table(
    "MovieRecs", f"movie_id bigint, {_RECOMMENDATIONS_DDL}", long_rows=True
)
USER_RECS = Table("UserRecs", f"user_id bigint, {_RECOMMENDATIONS_DDL}")
NEIGHBOUR_RATING = Table("NeighbourRating", _RATING_DDL, _BY_USER_AND_MOVIE)
NEIGHBOUR_RECS = Table(
    "NeighbourRecs",
    "user_id bigint, recommendations array<struct<movie_id: bigint, rating: double, because_id: bigint>>",
    _BY_USER,
)
GENRE_VECTOR = Table(
    "GenreVector", "movie_id bigint, name string, features array<double>"
)
GENRE_IDF = Table("GenreIdf", "bucket int, idf double")
TRAINING_RATING = Table("TrainingRating", _RATING_DDL)
TEST_RATING = Table("TestRating", _RATING_DDL)
TRAINING_VECTOR = Table(
    "TrainingVector", "kind string, id bigint, features array<double>"
)
MODEL_ERROR = Table(
    "ModelError",
    "yearmonth int, rating_count bigint, scored_rows bigint, squared_error double, rmse double",
)

# Serving tables for the front end
MOVIE_PAGE = Table(
    "MoviePage",
    "movie_id bigint, title string, release_year int, count bigint, avg double, median double, "
    "top_tags array<string>, review_count bigint",
    layouts=(_BY_MOVIE,),
)
USER_PAGE = Table(
    "UserPage",
    "user_id bigint, origin string, recommendations array<struct<movie_id: bigint, rating: double, title: string>>",
    layouts=(_BY_USER,),
)
WORD_CLOUD = Table(
    "WordCloud",
    "movie_id bigint, side string, review_count bigint, word_count bigint, mean_sentiment double, "
    "cloud_words array<string>, cloud_counts array<bigint>",
)
REQUEST_ANSWER = Table(
    "RequestAnswer",
    "request_id bigint, user_id bigint, pos int, recommended_id bigint, score double",
)

CORE_TABLES = (MOVIE, RATING, TAG)
ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
