"""Build the serving records for the site's movie and user pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    first,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from reelrank.functions.text import extract_release_year
from reelrank.operators import popular
from reelrank.operators.joins import look_up_lists, lookup_join
from reelrank.operators.merging import get_latest_ratings
from reelrank.operators.partitioning import estimate_aggregation_tasks
from reelrank.operators.ranking import order_by_count_desc, top_k
from reelrank.operators.statistics import parse_movie_genres
from reelrank.operators.tags import count_tag_terms
from reelrank.operators.vectors import LIST_LENGTH, recommend_for_users
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize

NUM_TOP_TAGS = 5


def build_movie_profiles(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each catalogue movie's release year, rating statistics, top tags and review count."""
    ranked_tags = top_k(
        count_tag_terms(tags),
        ["movie_id"],
        order_by_count_desc("tf", "term"),
        NUM_TOP_TAGS,
    )
    top_tags = ranked_tags.groupBy("movie_id").agg(
        sort_array(collect_list(struct("pos", "term")))["term"].alias("top_tags")
    )
    review_counts = reviews.groupBy("movie_id").agg(
        count_distinct("review_id").alias("review_count")
    )
    profiles = movies.select(
        "movie_id", "title", extract_release_year("title").alias("release_year")
    )
    for summary in (_summarise_ratings(ratings), top_tags, review_counts):
        profiles = profiles.join(summary, "movie_id", "left")
    return profiles.fillna(0, ["count", "review_count"]).withColumn(
        "top_tags", coalesce("top_tags", array())
    )


def build_user_history(
    users: DataFrame, ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return every rating and tag by the given ``users``, with the movie title where available."""
    events = ratings.withColumn("kind", lit("rating")).unionByName(
        tags.withColumn("kind", lit("tag")), allowMissingColumns=True
    )
    user_events = lookup_join(
        events, users.select("user_id").distinct(), "user_id", "left_semi"
    )
    with_titles = lookup_join(
        user_events,
        movies.select("movie_id", "title"),
        "movie_id",
        "left",
        keys_from=events,
    )
    return with_titles.select(
        "user_id", "kind", "movie_id", "title", "rating", "tag", "ts"
    )


def compute_genre_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and mean of the latest ratings per user and genre, along with the user's overall mean."""
    # A null genre stands for "all movies", so one aggregation yields both the per-genre and the overall means.
    movie_genres = parse_movie_genres(movies).withColumn(
        "names", array_append("names", lit(None).cast("string"))
    )
    num_tasks = estimate_aggregation_tasks(ratings.sparkSession, ratings.count())
    latest_ratings = get_latest_ratings(
        ratings.repartition(num_tasks, "user_id", "movie_id")
    )
    genre_stats = (
        lookup_join(latest_ratings, movie_genres, "movie_id", keys_from=ratings)
        .repartition(num_tasks, "user_id")
        .select("user_id", "rating", explode("names").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(count("*").alias("movie_count"), avg("rating").alias("avg"))
    )
    overall_first_window = Window.partitionBy("user_id").orderBy(
        desc("movie_count"), asc_nulls_first("genre")
    )
    ranked = genre_stats.select(
        "user_id",
        "genre",
        (row_number().over(overall_first_window) - 1).alias("pos"),
        "movie_count",
        "avg",
        first("avg").over(overall_first_window).alias("user_avg"),
    )
    return ranked.filter(col("genre").isNotNull())


def recommend_with_fallback(
    ratings: DataFrame,
    movies: DataFrame,
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend unseen catalogue movies to each user from the model, falling back to the most popular movies.

    The result includes titles and is sorted by user. Titles dominate the row size, so they are joined
    after the shuffle where possible.
    """
    titles = movies.select("movie_id", "title")
    catalogue_vectors = movie_vectors.join(titles, "movie_id", "left_semi")
    model_recs, popularity_ranking = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            recommend_for_users(user_vectors, catalogue_vectors, k, seen=ratings)
        ),
        lambda: popular.chart(ratings, among=titles),
    )
    all_users = (
        ratings.select("user_id")
        .union(user_vectors.select("user_id"))
        .dropna()
        .distinct()
    )
    fallback_recs = popular.first_unseen_lists(
        all_users.join(model_recs, "user_id", "left_anti"),
        ratings,
        popularity_ranking,
        k,
    )
    recs = model_recs.withColumn("origin", lit("model")).unionByName(
        fallback_recs.withColumn("origin", lit("popular"))
    )
    recs = recs.select(
        "user_id", "origin", "recommendations.movie_id", "recommendations.rating"
    )
    with_title_ids = recs.withColumn("title", col("movie_id"))
    with_titles = look_up_lists(
        with_title_ids, "user_id", "title", titles.toDF("id", "value"), k, in_order=True
    )
    return with_titles.select(
        "user_id",
        "origin",
        arrays_zip("movie_id", "rating", "title").alias("recommendations"),
    )


def _summarise_ratings(ratings: DataFrame) -> DataFrame:
    """Compute each movie's count, mean and exact median from a histogram of its ratings rather than the raw rows.

    The histograms are range-partitioned, so a movie with very many distinct values spans several tasks.
    Only one subtotal per movie and partition is shuffled to compute each partition's cumulative offset.
    """
    histogram = ratings.groupBy("movie_id", "rating").agg(
        count("*").alias("rows"), count("rating").alias("rated")
    )
    partitioned = materialize(
        histogram.repartitionByRange("movie_id", "rating").withColumn(
            "part", spark_partition_id()
        )
    )
    movie_window = Window.partitionBy("movie_id")
    range_keys = ["movie_id", "part"]
    subtotals = partitioned.groupBy(range_keys).agg(F.sum("rated").alias("own"))
    preceding_count = F.sum("own").over(movie_window.orderBy("part")) - col("own")
    offsets = subtotals.select(
        *range_keys,
        preceding_count.alias("before"),
        (F.sum("own").over(movie_window) / 2).alias("half")
    )
    running_count = F.sum("rated").over(
        Window.partitionBy(range_keys).orderBy("rating")
    )
    cumulative = partitioned.join(offsets, range_keys).withColumn(
        "through", col("before") + running_count
    )
    lower_median = F.min(when(col("through") >= col("half"), col("rating")))
    upper_median = F.min(when(col("through") > col("half"), col("rating")))
    return cumulative.groupBy("movie_id").agg(
        F.sum("rows").alias("count"),
        try_divide(F.sum(col("rating") * col("rated")), F.sum("rated")).alias("avg"),
        ((lower_median + upper_median) / 2).alias("median"),
    )
