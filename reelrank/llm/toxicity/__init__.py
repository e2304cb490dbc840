"""Document toxicity scoring with a recurrent network applied to overlapping windows of words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from reelrank.llm.corpus import text_or_empty
from reelrank.llm.toxicity.model import (
    TRAINING_STEPS,
    PREDICTION_SCHEMA,
    ToxicityModel,
    fit,
)
from reelrank.llm.words import make_text_udf
from reelrank.operators.arrays import column_to_numpy

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 32 << 20
MAX_TEXT_FRACTION = 1 / 32
SCORING_BATCH_BYTES = 2 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 42,
) -> ToxicityModel:
    """Train the network on the ``text`` of ``docs``, joined on ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Uses a seeded, stratified sample of whole texts, capped at ``max_rows`` and ``max_bytes`` with half of each per
    class. Texts larger than ``MAX_TEXT_FRACTION`` of ``max_bytes`` are excluded, as are rows with a null id or label.
    Duplicate ids count once, with the text that sorts last, and as toxic if any of their labels is. Null texts are
    treated as empty and other columns are ignored. If the sample lacks either class, the model predicts the class
    prior for every text that has words.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    n_total, n_toxic = labels.agg(count("*"), count_if(col("toxic") == 1)).first()

    sample_key = xxhash64(lit(seed), "doc_id")
    clean, toxic = (
        labels.filter(col("toxic") == label).orderBy(sample_key).limit(max_rows // 2)
        for label in (0, 1)
    )
    candidates = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    candidates = candidates.filter(
        octet_length("text") <= max_bytes * MAX_TEXT_FRACTION
    )
    # An id may have any number of rows. Deduplicate first to bound what the window function below has to sort.
    candidates = candidates.groupBy("toxic", sample_key.alias("draw")).agg(
        F.max("text").alias("text")
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    sample = (
        candidates.withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= max_bytes // 2)
        .toArrow()
    )
    sample = sample.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    # Additive smoothing keeps the log odds finite, and the prior below the threshold when there are no labels.
    return fit(
        sample["text"].combine_chunks(),
        column_to_numpy(sample["toxic"]),
        (n_toxic + 0.5) / (n_total + 2),
        steps,
        seed,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the ``first_word`` and ``n_words`` of its top window.

    Every window of ``text`` is scored and the maximum is used, with ties going to the first window. Texts that are
    null or have no words score 0. Rows are scored independently, so null and duplicate ids are preserved. Other
    columns are ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", _prediction_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    return docs.filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    return make_text_udf(model.verdicts, PREDICTION_SCHEMA, SCORING_BATCH_BYTES)("text")
