"""Queries that run each operator with its production settings on the full tables in the ``source`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    isnull,
    length,
    lit,
    lower,
    lpad,
    struct,
)

from reelrank.llm import quality, toxicity
from reelrank.llm.corpus import repartition_small_table, read_table, text_or_empty
from reelrank.llm.decontamination import find_leaks
from reelrank.llm.language_model import score_texts, train_language_model
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.packing import plan_batches
from reelrank.llm.sharding import write_shards
from reelrank.llm.simhash import near_duplicates
from reelrank.llm.tokenizer import Tokenizer
from reelrank.llm.urls import ALLOW, BLOCK, apply_url_rules
from reelrank.llm.warc.normalising import normalise_archives
from reelrank.llm.warc.reading import compute_payload_digests, read_index, read_records
from reelrank.llm.warc.records import MalformedArchiveError
from reelrank.llm.warc.writing import write_pages
from reelrank.sources.scratch import new_scratch_path

# Each rule is (host, path, verdict).
SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def archive_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalise them into ``target``, and read back each page's metadata."""
    target = target or new_scratch_path(spark, "archives")
    streams = write_pages(
        repartition_small_table(read_table(spark, source, "pages")),
        new_scratch_path(spark, "streams"),
    )
    if (
        malformed := normalise_archives(streams, target)
        .filter(col("error").isNotNull())
        .first()
    ):
        raise MalformedArchiveError(f"{malformed.source}: {malformed.error}")
    return compute_payload_digests(read_records(read_index(spark, target)))


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components = near_duplicates(_read_documents(spark, source))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a model and a unigram baseline trained on nine of ten folds."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    scores = score_texts(docs, model)
    scores = scores.withColumns(
        {"held_out": held_out, "train_tokens": lit(model.tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the URLs in ``blocklist`` if no rule matches."""
    columns = ("host", "path", "verdict")
    rows = (
        struct(*(lit(value).alias(name) for name, value in zip(columns, rule)))
        for rule in SITE_RULES
    )
    rules = pages.sparkSession.range(1, numPartitions=1).select(inline(array(*rows)))
    verdicts = apply_url_rules(pages.select("page_id", "url"), rules, blocklist)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return the license notices in each document with their character spans."""
    return scan_licenses(_read_documents(spark, source))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _read_documents(spark, source)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality.apply_quality_rules(docs, quality.plan_cascade(docs), metrics)
    base_failed = quality.TOO_SHORT.broken(results) | quality.REPEATED_PASSAGES.broken(
        results
    )
    return results.select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def shuffled_shards(
    spark: SparkSession, source: str, target: str | None = None, shards: int = 16
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts in ``target``, and read back their shard assignments."""
    sharded = write_shards(
        read_table(spark, source, "documents"),
        target or new_scratch_path(spark, "shards"),
        shards,
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each (document, benchmark item) pair in which the document leaks the item."""
    return find_leaks(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    )


def length_bucket_batches(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Return every document's sequences with their length buckets and batch positions."""
    return plan_batches(
        _read_documents(spark, source), Tokenizer.load(spark, vocabulary)
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a network trained on the labels from three of four folds."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(2, 4)
    model = toxicity.train_toxicity(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "first_word",
        "n_words",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of the decimal id. A null id yields null, excluding the row from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_table(read_table(spark, source, "documents")).select(
        "doc_id", "text"
    )
