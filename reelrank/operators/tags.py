"""TF-IDF over free-text tags, and all-pairs movie similarity based on those weights.

Vectors stay as ``(movie_id, term)`` rows throughout: the vocabulary is unbounded, and one movie can use much of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    when,
)

from reelrank.functions.scores import exceeds_threshold, inverse_document_frequency
from reelrank.functions.text import normalise_tag
from reelrank.operators.genres import CONTENT_THRESHOLD
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import hash_bucket, repartition_by_keys
from reelrank.operators.ranking import collect_recommendations
from reelrank.sources.scratch import materialize

# Document frequencies are binned into bands spanning a factor of 2^(1/4); terms in a band count as equally frequent.
BANDS_PER_DOUBLING = 4
# Number of a term's movies that one task compares against the term's other movies.
MOVIES_PER_TASK = 256


def count_tag_terms(tags: DataFrame) -> DataFrame:
    """Return the term frequency ``tf`` for each movie and ``term``."""
    counts = tags.groupBy("movie_id", normalise_tag("tag").alias("term")).agg(
        count("*").alias("tf")
    )
    return counts.filter(col("movie_id").isNotNull() & col("term").isNotNull())


def compute_tfidf_weights(tags: DataFrame) -> DataFrame:
    """Return the term counts with their document frequency (``holders``), ``idf`` and TF-IDF ``weight``."""
    counts = materialize(count_tag_terms(tags))
    doc_freqs = counts.groupBy("term").agg(count("*").alias("holders"))
    num_movies = counts.select(count_distinct("movie_id")).scalar()
    weighted = lookup_join(
        counts,
        doc_freqs.withColumn("idf", inverse_document_frequency(num_movies, "holders")),
        "term",
    )
    return weighted.select(
        "movie_id",
        "term",
        "tf",
        "idf",
        (col("tf") * col("idf")).alias("weight"),
        "holders",
    )


def find_similar_pairs(
    weights: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Return each pair whose cosine similarity ``score`` exceeds ``threshold`` once, with ``movie_id < similar_id``.

    This is an exact prefix filter (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
    A term's ``reach`` is the L2 norm of the unit vector restricted to terms that are at least as frequent.
    The cosine of two movies is at most the product of these norms for the rarest term they share,
    so a frequent tag produces a candidate pair only if it dominates both vectors.
    """
    entries = materialize(_normalize_weights(weights))
    indexed = entries.filter((col("reach") > threshold) & (col("holders") > 1))
    num_tasks = ceil(col("holders") / MOVIES_PER_TASK).cast("int")
    short_side = repartition_by_keys(
        indexed.withColumn("task", hash_bucket(num_tasks, "movie_id")), "term", "task"
    ).alias("short")
    long_side = repartition_by_keys(
        indexed.withColumn("task", explode(sequence(lit(0), num_tasks - 1))),
        "term",
        "task",
    ).alias("long")
    candidates = (
        short_side.join(long_side, ["term", "task"])
        .filter(
            "short.terms < long.terms OR (short.terms = long.terms AND short.movie_id < long.movie_id)"
        )
        .filter(col("short.reach") * col("long.reach") > threshold)
        .select(
            col("short.movie_id").alias("short_id"),
            col("long.movie_id").alias("long_id"),
        )
        .distinct()
    )
    # Score each candidate by looking up the terms of the shorter vector in the longer one.
    # A movie with very many terms is the shorter side of few pairs, so its terms are salted and those pairs replicated.
    scored = (
        lookup_join(
            entries.selectExpr("movie_id AS short_id", "term", "unit AS short_unit"),
            candidates,
            "short_id",
        )
        .join(
            entries.selectExpr("movie_id AS long_id", "term", "unit AS long_unit"),
            ["long_id", "term"],
        )
        .groupBy("short_id", "long_id")
        .agg(F.sum(col("short_unit") * col("long_unit")).alias("score"))
    )
    return scored.filter(exceeds_threshold("score", threshold)).select(
        least("short_id", "long_id").alias("movie_id"),
        greatest("short_id", "long_id").alias("similar_id"),
        "score",
    )


def pairs_to_ranked_lists(pairs: DataFrame, k: int | None = None) -> DataFrame:
    """Return a ranked list of similar movies per movie, optionally limited to ``k``. Each pair counts in both directions."""
    symmetric_pairs_expr = (
        "stack(2, movie_id, similar_id, similar_id, movie_id) AS (movie_id, similar_id)"
    )
    return collect_recommendations(
        pairs.selectExpr(symmetric_pairs_expr, "score"),
        ["movie_id"],
        "similar_id",
        "score",
        k=k,
    )


def _normalize_weights(weights: DataFrame) -> DataFrame:
    """Return non-zero entries with their L2-normalised weight (``unit``), ``reach`` and the movie's number of ``terms``."""
    banded = weights.filter(col("weight") > 0).withColumn(
        "band", floor(log2("holders") * BANDS_PER_DOUBLING)
    )
    # Aggregating by band limits each movie's summary to a few hundred values, regardless of its term count.
    band_totals = banded.groupBy("movie_id", "band").agg(
        F.sum(F.pow("weight", 2)).alias("mass"), count("*").alias("terms")
    )
    summaries = band_totals.groupBy("movie_id").agg(
        collect_list(struct("band", "mass")).alias("bands"),
        F.sum("mass").alias("mass"),
        F.sum("terms").alias("terms"),
    )
    cumulative_squared_norm = aggregate(
        "bands",
        lit(0.0),
        lambda acc, x: acc + when(x.band >= col("band"), x.mass).otherwise(0.0),
    )
    return lookup_join(banded, summaries, "movie_id").select(
        "movie_id",
        "term",
        "holders",
        "terms",
        (col("weight") / sqrt("mass")).alias("unit"),
        sqrt(cumulative_squared_norm / col("mass")).alias("reach"),
    )
