"""Multinomial naive Bayes sentiment classifier, trained on the star ratings of reviews.

The model is a table with one log-odds weight per term, and scoring is a join and a sum. MLlib's
classifier would need the whole vocabulary in one dense vector, or feature hashing, which causes collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    ln,
)

from reelrank.functions.ratings import in_training_fold, sentiment_label
from reelrank.functions.text import extract_bigram_terms
from reelrank.operators.joins import lookup_join
from reelrank.operators.reviews import deduplicate_reviews
from reelrank.sources.scratch import materialize

# Decimal sums are exact and order-independent, so identical texts get identical scores.
_WEIGHT_TYPE = "decimal(18,15)"


def score_reviews(reviews: DataFrame, train_filter: Column | None = None) -> DataFrame:
    """Return each review that has a body with its ``label``, ``is_train`` and ``sentiment`` (probability of being positive).

    The model is trained on the labelled reviews that match ``train_filter``, or on all of them by default.
    """
    texts = deduplicate_reviews(
        reviews.filter(col("body").isNotNull()), "movie_id", "stars", "body"
    )
    return score_terms(
        texts.withColumn("terms", extract_bigram_terms("body")).drop("body"),
        train_filter,
    )


def score_terms(texts: DataFrame, train_filter: Column | None = None) -> DataFrame:
    """Like :func:`score_reviews`, for distinct rows with ``stars`` and tokenised ``terms`` instead of a body."""
    label = sentiment_label("stars")
    is_train = (
        label.isNotNull() if train_filter is None else label.isNotNull() & train_filter
    )
    documents = materialize(texts.withColumns({"label": label, "is_train": is_train}))
    training = documents.filter("is_train")
    prior = training.select(
        ln((count_if(col("label") == 1) + 1) / (count_if(col("label") == 0) + 1))
    )

    columns = [name for name in documents.columns if name != "terms"]
    terms = documents.select(*columns, explode_outer("terms").alias("term"))
    weighted = lookup_join(terms, _compute_term_weights(training), "term", "left")
    weight_sums = weighted.groupBy(*columns).agg(F.sum("weight").alias("sum"))
    log_odds = prior.scalar() + coalesce(col("sum").cast("double"), lit(0.0))
    return weight_sums.select(*columns, (1 / (1 + exp(-log_odds))).alias("sentiment"))


def score_with_holdout(reviews: DataFrame) -> DataFrame:
    """Score all reviews with a model trained on 70% of the labelled ones, holding out the rest for evaluation."""
    return score_reviews(reviews, in_training_fold("review_id")).drop("stars")


def aggregate_movie_sentiment(reviews: DataFrame) -> DataFrame:
    """Return the review count, mean sentiment and mean star rating per movie."""
    scored = score_reviews(reviews).filter(col("movie_id").isNotNull())
    return scored.groupBy("movie_id").agg(
        count("*").alias("review_count"),
        F.round(avg("sentiment"), 6).alias("mean_sentiment"),
        avg("stars").alias("mean_stars"),
    )


def _compute_term_weights(training: DataFrame) -> DataFrame:
    """Return each term's log-likelihood ratio of positive to negative reviews, with add-one smoothing."""
    counts = materialize(
        training.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            (F.sum("label") + 1).alias("positive"),
            (F.sum(1 - col("label")) + 1).alias("negative"),
        )
    )
    neg_to_pos_ratio = counts.select(F.sum("negative") / F.sum("positive")).scalar()
    weight = ln(col("positive") / col("negative") * neg_to_pos_ratio)
    return counts.select("term", weight.cast(_WEIGHT_TYPE).alias("weight"))
