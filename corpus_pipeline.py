"""Pipeline that turns raw documents into training batches.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``.

The four filter stages preserve all input columns, regardless of their names, and never truncate a text. Null and
empty texts are dropped by the quality rules, and duplicate rows are removed by the near-duplicate stage. Rows are
not dropped for having a null id. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.corpus import repartition_small_table, read_table
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.packing import plan_batches
from reelrank.llm.quality import drop_low_quality
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.llm.tokenizer import Tokenizer
from reelrank.llm.toxicity import drop_toxic, train_toxicity
from reelrank.sources.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document it classifies as toxic."""
    return drop_toxic(
        repartition_small_table(docs),
        train_toxicity(docs, read_table(spark, sf_dir, "labels")),
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that leak a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches and return one row per sequence."""
    return plan_batches(docs, Tokenizer.load(spark))


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
