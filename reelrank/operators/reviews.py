"""Cleaning, term frequencies and word counts for scraped reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnull,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from reelrank.functions.ratings import sentiment_label
from reelrank.functions.text import extract_bigram_terms, normalise_whitespace
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import repartition_by_keys
from reelrank.operators.quality import first_fault
from reelrank.operators.ranking import order_by_count_desc, top_k
from reelrank.operators.segmentation import segment
from reelrank.sources.scratch import materialize

WORD_CLOUD_SIZE = 50


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of ``review_id`` and ``columns``, repartitioned for text processing."""
    return repartition_by_keys(
        reviews.select("review_id", *columns).distinct(), "review_id"
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, normalise body whitespace, and add a ``copies`` count and a ``reason`` for invalid rows."""
    deduplicated_df = reviews.groupBy(*reviews.columns).agg(count("*").alias("copies"))
    reject_rules = {
        "no_movie": isnull("movie_id"),
        "no_body": isnull("body"),
        "blank_body": col("body") == "",
    }
    return deduplicated_df.withColumn("body", normalise_whitespace("body")).withColumn(
        "reason", first_fault(reject_rules)
    )


def count_review_terms(reviews: DataFrame) -> DataFrame:
    """Return one row per review and distinct ``term`` with its ``occurrences``, dropping the body.

    A review without terms keeps one row with a null term.
    """
    group_cols = [name for name in reviews.columns if name != "body"]
    terms_df = reviews.select(
        *group_cols, explode_outer(extract_bigram_terms("body")).alias("term")
    )
    return terms_df.groupBy(*group_cols, "term").agg(count("term").alias("occurrences"))


def compute_term_frequencies(reviews: DataFrame) -> DataFrame:
    """Count each term's occurrences and its document frequency in all, positive and negative reviews."""
    tokenized_df = deduplicate_reviews(reviews, "stars", "body").select(
        "stars", extract_bigram_terms("body").alias("terms")
    )
    # Prepend each review's distinct terms to its full term list to avoid aggregating by review and term.
    prefixed_df = tokenized_df.withColumn("different", array_distinct("terms")).select(
        "stars",
        size("different").alias("leading"),
        concat("different", "terms").alias("terms"),
    )
    terms_df = prefixed_df.select(
        "stars", "leading", posexplode_outer("terms").alias("place", "term")
    ).dropna(subset="term")
    is_distinct_term = col("place") < col("leading")
    return terms_df.groupBy("term").agg(
        count_if(~is_distinct_term).alias("occurrences"),
        count_if(is_distinct_term).alias("review_count"),
        count_if(is_distinct_term & (sentiment_label("stars") == 1)).alias(
            "positive_reviews"
        ),
        count_if(is_distinct_term & (sentiment_label("stars") == 0)).alias(
            "negative_reviews"
        ),
    )


def build_word_clouds(
    reviews: DataFrame, lexicon: DataFrame, k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the ``k`` most frequent words in each movie's reviews, excluding stop words."""
    texts_df = deduplicate_reviews(
        reviews.dropna(subset=["movie_id", "body"]), "movie_id", "body"
    )
    words_df = segment(texts_df, lexicon).select(
        "movie_id", explode("words").alias("word")
    )
    content_words_df = lookup_join(
        words_df, lexicon.filter("is_stop").select("word"), "word", "left_anti"
    )
    ranked_df = top_k(
        content_words_df.groupBy("movie_id", "word").count(),
        ["movie_id"],
        order_by_count_desc(tie="word"),
        k,
    )
    return ranked_df.select("movie_id", "pos", "word", "count")


def extract_content_words(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each review's ``review_id``, ``movie_id``, ``stars`` and ``words`` in order, excluding stop words."""
    review_cols = ["review_id", "movie_id", "stars"]
    segmented_df = materialize(
        segment(deduplicate_reviews(reviews, *review_cols[1:], "body"), lexicon).drop(
            "body"
        )
    )
    words_df = segmented_df.select(
        "review_id", posexplode("words").alias("place", "word")
    )
    words_by_review = lookup_join(
        words_df, lexicon.filter("is_stop").select("word"), "word", "left_anti"
    ).groupBy("review_id")
    ordered_df = words_by_review.agg(
        sort_array(collect_list(struct("place", "word")))["word"].alias("words")
    )
    return (
        segmented_df.select(review_cols)
        .join(ordered_df, "review_id", "left")
        .withColumn("words", coalesce("words", array()))
    )


def build_word_clouds_by_polarity(
    scored_reviews: DataFrame, k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return review and word counts, mean ``sentiment`` and the top ``k`` words per ``movie_id`` and ``side``."""
    group_cols = ["movie_id", "side"]
    totals_df = scored_reviews.groupBy(group_cols).agg(
        count("*").alias("review_count"),
        F.sum(size("words")).alias("word_count"),
        avg("sentiment").alias("mean_sentiment"),
    )
    word_counts_df = (
        scored_reviews.select(*group_cols, explode("words").alias("word"))
        .groupBy(*group_cols, "word")
        .count()
    )
    cloud_agg = sort_array(collect_list(struct("pos", "word", "count"))).alias("cloud")
    clouds_df = (
        top_k(word_counts_df, group_cols, order_by_count_desc(tie="word"), k)
        .groupBy(group_cols)
        .agg(cloud_agg)
    )
    cloud_cols = (
        coalesce(col("cloud")[name], array()).alias(f"cloud_{name}s")
        for name in ("word", "count")
    )
    return totals_df.join(clouds_df, group_cols, "left").select(
        *totals_df.columns, *cloud_cols
    )
