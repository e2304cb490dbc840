"""Job input tables, validated against their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reelrank import tables
from reelrank.sources.models import require_matching_models
from reelrank.sources.warehouse import Warehouse
from reelrank.tables import Table

PARQUET_NAMES = {
    tables.MOVIE: "movies.parquet",
    tables.RATING: "ratings.parquet",
    tables.TAG: "movie_tags.parquet",
    tables.REVIEW: "reviews.parquet",
    tables.LEXICON: "lexicon.parquet",
    tables.USER_VECTOR: "user_vectors.parquet",
    tables.MOVIE_VECTOR: "movie_vectors.parquet",
    tables.PAGE_REQUEST: "page_requests.parquet",
    tables.MOVIE_LINE: "movies_csv.parquet",
    tables.RATING_LINE: "ratings_csv.parquet",
    tables.TAG_LINE: "tags_csv.parquet",
}


class Inputs:
    """Reader for the tables in ``source``: a warehouse written by an earlier job, a Parquet folder, or both."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self._stored = Warehouse(spark, source)

    def has(self, table: Table) -> bool:
        parquet_name = PARQUET_NAMES.get(table)
        return self._stored.exists(table) or (
            parquet_name is not None and self._stored.folder.exists(parquet_name)
        )

    def read(self, table: Table) -> DataFrame:
        if self._stored.exists(table) or table not in PARQUET_NAMES:
            return self._stored.read(table)
        return table.conform(
            self.spark.read.parquet(self._stored.folder.child(PARQUET_NAMES[table]))
        )

    @cached_property
    def movies(self) -> DataFrame:
        """The movie catalogue, one row per id. The warehouse table keeps every loaded record, so it is deduplicated."""
        movies_df = self.read(tables.MOVIE)
        if not self._stored.exists(tables.MOVIE):
            return movies_df
        grouped_by_id = movies_df.filter(col("movie_id").isNotNull()).groupBy(
            "movie_id"
        )
        return grouped_by_id.agg(F.max(struct("title", "genres")).alias("kept")).select(
            "movie_id", "kept.*"
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return self.read(tables.RATING)

    @cached_property
    def tags(self) -> DataFrame:
        return self.read(tables.TAG)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read(tables.REVIEW)

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.read(tables.LEXICON)

    @cached_property
    def user_vectors(self) -> DataFrame:
        """The user vectors. Raises ``ModelMismatchError`` if the movie vectors come from a different model."""
        require_matching_models(self._stored)
        return self.read(tables.USER_VECTOR)

    @cached_property
    def movie_vectors(self) -> DataFrame:
        return self.read(tables.MOVIE_VECTOR)

    @cached_property
    def page_requests(self) -> DataFrame:
        return self.read(tables.PAGE_REQUEST)
