"""Near-duplicate document detection using SimHash fingerprints, BK-tree search and connected components."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, length, struct, xxhash64

from reelrank.llm.corpus import size_aware_join
from reelrank.llm.simhash.components import connected_components
from reelrank.llm.simhash.fingerprints import fingerprints
from reelrank.llm.simhash.links import MAX_TREE_NODES, find_similarity_edges
from reelrank.llm.words import make_text_udf
from reelrank.sources.scratch import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if their fingerprints differ in at most ``radius`` bits. Fingerprints are
    deduplicated before the search, so each is searched once regardless of how many documents share it.

    Texts are not truncated; one with fewer than ``shingle_words`` words is a single shingle. Null and blank
    texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved, and sharing an id
    does not by itself connect two rows. A component with only null ids has a null id. Other columns are
    ignored, and empty input produces an empty result.
    """
    assigned = _assign_representatives(docs, shingle_words, radius, tree_nodes)
    return assigned.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one row with the smallest id per :func:`near_duplicates` component, preserving all columns."""
    assigned = _assign_representatives(docs, shingle_words, radius, MAX_TREE_NODES)
    is_representative = (col("identity") == col("leader")).alias("leads")
    key_counts = assigned.groupBy(
        col("identity").cast("string").alias("key"), is_representative
    ).count()
    keyed_docs = docs.select(
        _row_identity().cast("string").alias("key"), struct("*").alias("row")
    )
    flagged = size_aware_join(
        keyed_docs,
        key_counts.filter("count > 1 OR NOT leads"),
        "key",
        "left",
        length("key"),
    )
    # Only representatives that occur more than once need the shuffle that dropDuplicates triggers.
    return (
        flagged.filter("leads IS NULL")
        .unionByName(flagged.filter("leads").dropDuplicates(["key"]))
        .select("row.*")
    )


def _row_identity() -> Column:
    """Build a row key that handles null and duplicate ids. The smallest key in a component is its representative."""
    return struct(
        isnull("doc_id").alias("nameless"), "doc_id", xxhash64("text").alias("content")
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, radius: int, tree_nodes: int
) -> DataFrame:
    simhash_udf = make_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )
    hashed = materialize(
        docs.select(
            _row_identity().alias("identity"), simhash_udf("text").alias("fingerprint")
        )
    )
    by_fingerprint = hashed.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(F.min("identity").alias("first"), count("*").alias("rows"))
    )
    roots = connected_components(
        find_similarity_edges(distinct, radius, tree_nodes)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "rows > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    representatives = size_aware_join(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )
    hashed = size_aware_join(
        hashed, representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return hashed.withColumn("leader", coalesce("leader", "identity"))
