"""Discover out-of-vocabulary words in the reviews.

Segmentation splits such a word into the same tokens every time. An n-gram is accepted as a word if it
has high *cohesion* (it is far more frequent than its parts would be together by chance) and high
*branching entropy* (it has many different neighbours on both sides, which rules out fragments of longer words).
There is no maximum word length: n-grams are extended for as long as any of them could still become a word.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    try_divide,
    when,
)

from reelrank.functions.text import HAN_PATTERN
from reelrank.operators.joins import lookup_join
from reelrank.operators.partitioning import (
    hash_bucket,
    repartition_by_index,
    repartition_by_keys,
    estimate_aggregation_tasks,
)
from reelrank.operators.segmentation import segment
from reelrank.sources.scratch import materialize

# Maximum n-gram length counted in the first pass. Each further pass doubles it.
FIRST_PASS_MAX_TOKENS = 4
MIN_OCCURRENCES = 4
MIN_COHESION = 0.5
MIN_BRANCHING_ENTROPY = 1.0


def discover_new_words(
    reviews: DataFrame,
    lexicon: DataFrame,
    min_occurrences: int = MIN_OCCURRENCES,
    min_cohesion: float = MIN_COHESION,
    min_entropy: float = MIN_BRANCHING_ENTROPY,
) -> DataFrame:
    """Return proposed lexicon entries (``word`` and ``freq``) with their supporting statistics.

    ``cohesion`` is the lowest normalised pointwise mutual information (at most 1) over the word's split points.
    ``freedom`` is the lower of its left and right branching entropies. ``freq`` is its occurrence count
    scaled to the lexicon's corpus. Reviews are deduplicated by body first.
    """
    if min_entropy <= 0:
        raise ValueError(f"the least freedom must be positive, not {min_entropy}")
    texts = repartition_by_keys(reviews.select("body").distinct(), "body")
    runs = texts.select(
        explode(regexp_extract_all("body", lit(f"({HAN_PATTERN}+)"), 1)).alias("body")
    )
    runs = materialize(
        segment(runs, lexicon).select(
            monotonically_increasing_id().alias("run"), "words"
        )
    )
    ngrams = _find_frequent_ngrams(runs, min_occurrences)

    candidates = ngrams.filter((size("pieces") > 1) & (col("freedom") >= min_entropy))
    splits = candidates.withColumn(
        "joint", explode(sequence(lit(1), size("pieces") - 1))
    ).withColumns(
        {
            "head": F.slice("pieces", 1, col("joint")),
            "tail": F.slice("pieces", col("joint") + 1, size("pieces")),
        }
    )
    for part in ("head", "tail"):
        counts = ngrams.selectExpr(
            f"pieces AS {part}", f"double(occurrences) AS {part}_count"
        )
        splits = splits.join(counts, part, "left")
    # A tail with no count always follows the same token, so it is as frequent as the next longer tail.
    filled_tail_count = F.max("tail_count").over(
        Window.partitionBy("pieces").orderBy("joint")
    )
    splits = splits.withColumn("tail_count", greatest(filled_tail_count, "occurrences"))
    pmi = ln(
        col("occurrences") / col("head_count") * col("all_pieces") / col("tail_count")
    )
    cohesion = try_divide(pmi, ln(col("all_pieces") / col("occurrences")))
    scored = (
        splits.withColumn("all_pieces", runs.select(F.sum(size("words"))).scalar())
        .groupBy(
            array_join("pieces", "").alias("word"),
            "occurrences",
            "freedom",
            "all_pieces",
        )
        .agg(F.min(cohesion).alias("cohesion"))
    )
    relative_freq = col("occurrences") / col("all_pieces")
    freq = ceil(
        relative_freq * lexicon.select(F.sum(col("freq").cast("double"))).scalar()
    )
    new_words = scored.filter(col("cohesion") >= min_cohesion).join(
        lexicon, "word", "left_anti"
    )
    return new_words.select(
        "word", freq.alias("freq"), "occurrences", "cohesion", "freedom"
    )


def extend(lexicon: DataFrame, new_words: DataFrame) -> DataFrame:
    """Return the lexicon with ``new_words`` appended."""
    return lexicon.unionByName(
        new_words.select("word", "freq", lit(False).alias("is_stop"))
    )


def _find_frequent_ngrams(runs: DataFrame, min_occurrences: int) -> DataFrame:
    """Return the frequent n-grams, extending only the frequent prefixes whose left context varies."""
    active_runs = runs.withColumn("starts", sequence(lit(0), size("words") - 1))
    min_length = 1
    max_length = FIRST_PASS_MAX_TOKENS
    levels = []
    while not levels or not active_runs.isEmpty():
        counts = _count_ngrams(active_runs, min_length, max_length)
        levels.append(materialize(counts.filter(col("occurrences") >= min_occurrences)))
        prefixes = levels[-1].filter((size("pieces") == max_length) & col("is_open"))
        active_runs = materialize(
            runs.join(_find_prefix_positions(prefixes, active_runs, max_length), "run")
        )
        min_length = max_length + 1
        max_length = 2 * max_length
    return reduce(DataFrame.union, levels)


def _count_ngrams(runs: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Compute ``occurrences`` and ``freedom`` for n-grams (``pieces``) of these lengths at each run's ``starts``.

    ``is_open`` is false if an n-gram always follows the same token, in which case all its extensions do too.
    """
    if min_length == 1 < max_length:
        return _count_ngrams(runs, 1, 1).union(_count_ngrams(runs, 2, max_length))
    positions = runs.select("words", explode("starts").alias("start"))
    spans = positions.filter(size("words") - col("start") >= min_length).select(
        get("words", col("start") - 1).alias("before"),
        F.slice("words", col("start") + 1, max_length + 1).alias("words"),
        lit(0).alias("part"),
    )
    if min_length > 1:
        # Longer n-grams are mostly unique, so map-side aggregation saves nothing. Instead each span is
        # shuffled once, by its leading tokens, and all n-grams with that prefix are counted in the same task.
        num_starts = runs.agg(F.sum(size("starts"))).first()[0] or 0
        num_tasks = estimate_aggregation_tasks(
            runs.sparkSession, 2 * num_starts * (max_length - min_length + 1)
        )
        partition_id = hash_bucket(num_tasks, F.slice("words", 1, min_length))
        serialized = spans.withColumns(
            {"part": partition_id, "words": array_join("words", " ")}
        )
        spans = repartition_by_index(serialized, "part", num_tasks).withColumn(
            "words", split("words", " ")
        )
    lengths = sequence(lit(min_length), least(size("words"), lit(max_length)))
    neighbours = array("before", get("words", col("count")))
    ngrams = spans.withColumn("count", explode(lengths)).select(
        "part",
        F.slice("words", 1, col("count")).alias("pieces"),
        neighbours.alias("around"),
    )
    contexts = ngrams.select(
        "part", "pieces", posexplode("around").alias("side", "neighbour")
    )
    context_counts = contexts.groupBy("part", "pieces", "side", "neighbour").count()
    # Each run boundary counts as a distinct neighbour, so its n * ln(n) term is zero.
    n_log_n = when(isnotnull("neighbour"), col("count") * ln("count")).otherwise(0.0)
    left_sum, right_sum = (F.sum(when(col("side") == side, n_log_n)) for side in (0, 1))
    occurrences = F.sum(when(col("side") == 0, col("count")))
    max_left_count = F.max(
        when((col("side") == 0) & isnotnull("neighbour"), col("count")).otherwise(0)
    )
    ngram_stats = context_counts.groupBy("part", "pieces").agg(
        occurrences.alias("occurrences"),
        (ln(occurrences) - greatest(left_sum, right_sum) / occurrences).alias(
            "freedom"
        ),
        (max_left_count < occurrences).alias("is_open"),
    )
    return ngram_stats.drop("part")


def _find_prefix_positions(
    prefixes: DataFrame, runs: DataFrame, length: int
) -> DataFrame:
    """Return, per ``run``, the ``starts`` at which one of the ``prefixes`` occurs.

    A match that overlaps the previous occurrence of the same prefix is dropped. Otherwise a character
    repeated a thousand times would expand into half a million n-grams.
    """
    prefix = array_join(F.slice("words", col("start") + 1, length), " ").alias("stem")
    positions = runs.withColumn("start", explode("starts")).select(
        "run", "start", prefix
    )
    matches = lookup_join(
        positions,
        prefixes.select(array_join("pieces", " ").alias("stem")),
        "stem",
        "left_semi",
    )
    gap = col("start") - lag("start", default=-length).over(
        Window.partitionBy("run", "stem").orderBy("start")
    )
    non_overlapping = matches.withColumn("gap", gap).filter(col("gap") >= length)
    return non_overlapping.groupBy("run").agg(collect_list("start").alias("starts"))
