"""Jobs that build serving data for the front end."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import tables
from reelrank.operators import pages
from reelrank.operators.ranking import explode_recommendations
from reelrank.operators.vectors import LIST_LENGTH
from reelrank.sources.inputs import Inputs
from reelrank.sources.warehouse import Warehouse


def movie_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one denormalised record per catalogue movie to MoviePage, for lookups by movie."""
    inputs = Inputs(spark, source)
    profiles = pages.build_movie_profiles(
        inputs.movies, inputs.ratings, inputs.tags, inputs.reviews
    )
    return Warehouse(spark, target).replace(tables.MOVIE_PAGE, profiles)


def user_history_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return the full rating and tag history of each user in the page requests."""
    inputs = Inputs(spark, source)
    return pages.build_user_history(
        inputs.page_requests, inputs.ratings, inputs.tags, inputs.movies
    )


def user_genre_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Rank each user's genres by number of movies rated, with the user's per-genre and overall mean ratings."""
    inputs = Inputs(spark, source)
    return pages.compute_genre_preferences(inputs.ratings, inputs.movies)


def user_recs_with_fallback(
    spark: SparkSession, source: str, target: str | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Write recommendations with movie titles for every known user to UserPage, for lookups by user.

    Falls back to popular movies for users with no model recommendations.
    """
    inputs = Inputs(spark, source)
    recs = pages.recommend_with_fallback(
        inputs.ratings, inputs.movies, inputs.user_vectors, inputs.movie_vectors, k
    )
    stored_recs = Warehouse(spark, target).replace(
        tables.USER_PAGE, recs, in_order=True
    )
    exploded_recs = explode_recommendations(
        stored_recs, ["user_id", "origin"], "movie_id", "score", "title"
    )
    return exploded_recs.select(
        "user_id", "pos", "movie_id", "title", "origin", "score"
    )
