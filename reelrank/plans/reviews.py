"""Text analysis jobs for scraped short reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from reelrank import tables
from reelrank.functions.scores import exceeds_threshold
from reelrank.operators import new_words, reviews, sentiment
from reelrank.operators.segmentation import segment
from reelrank.sources.inputs import Inputs
from reelrank.sources.scratch import materialize
from reelrank.sources.warehouse import Warehouse


def load_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate reviews and normalise whitespace. Write valid rows to CleanReview, the rest to ReviewQuarantine."""
    cleaned = materialize(reviews.clean_reviews(Inputs(spark, source).reviews))
    outputs = {
        tables.CLEAN_REVIEW: cleaned.filter("reason IS NULL"),
        tables.REVIEW_QUARANTINE: cleaned.filter("reason IS NOT NULL"),
    }
    return Warehouse(spark, target).replace_all(outputs)[tables.CLEAN_REVIEW]


def review_analysis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    k: int = reviews.WORD_CLOUD_SIZE,
) -> DataFrame:
    """Clean, segment and score all reviews, and write each movie's positive and negative word clouds to WordCloud.

    Each review's words and sentiment are written to ReviewSentiment. Polarity is based on its text, not its stars.
    """
    warehouse = Warehouse(spark, target)
    cleaned = load_reviews(spark, source, warehouse.root)
    words = materialize(
        reviews.extract_content_words(cleaned, Inputs(spark, source).lexicon)
    )
    scores = sentiment.score_terms(
        words.select("review_id", "stars", col("words").alias("terms"))
    )
    polarity = when(exceeds_threshold("sentiment", 0.5), "praise").otherwise(
        "criticism"
    )
    classified = words.join(
        scores.select("review_id", "sentiment", polarity.alias("side")), "review_id"
    )
    classified = warehouse.replace(tables.REVIEW_SENTIMENT, classified)
    return warehouse.replace(
        tables.WORD_CLOUD, reviews.build_word_clouds_by_polarity(classified, k)
    )


def review_segmentation(
    spark: SparkSession, source: str, learn_words: bool = False
) -> DataFrame:
    """Segment each review into words. With ``learn_words``, first add out-of-vocabulary words to the lexicon."""
    inputs = Inputs(spark, source)
    lexicon = inputs.lexicon
    if learn_words:
        lexicon = materialize(
            new_words.extend(
                lexicon, new_words.discover_new_words(inputs.reviews, lexicon)
            )
        )
    segmented = segment(reviews.deduplicate_reviews(inputs.reviews, "body"), lexicon)
    return segmented.select("review_id", "words", size("words").alias("word_count"))


def review_new_words(
    spark: SparkSession, source: str, min_occurrences: int = new_words.MIN_OCCURRENCES
) -> DataFrame:
    """Find out-of-vocabulary words in the reviews, such as names and slang, that can be added to the lexicon."""
    inputs = Inputs(spark, source)
    return new_words.discover_new_words(inputs.reviews, inputs.lexicon, min_occurrences)


def review_word_cloud(
    spark: SparkSession, source: str, k: int = reviews.WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the words and counts for each movie's word cloud."""
    inputs = Inputs(spark, source)
    return reviews.build_word_clouds(inputs.reviews, inputs.lexicon, k)


def review_term_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Compute term frequencies overall and in positive and negative reviews, without using a lexicon."""
    return reviews.compute_term_frequencies(Inputs(spark, source).reviews)


def review_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Score each review's sentiment with a model trained on a subset of the star-rated reviews."""
    return sentiment.score_with_holdout(Inputs(spark, source).reviews)


def movie_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean review sentiment and mean star rating for each movie."""
    return sentiment.aggregate_movie_sentiment(Inputs(spark, source).reviews)
