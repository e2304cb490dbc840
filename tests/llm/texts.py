"""Small test corpora. All texts, addresses and insults here and in the tests are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba co di fu ge ha ji ko lu me ni po qua ré si tu vö wi xe zo".split()
SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row record key bucket count identity fingerprint score leaks sums weight toxic digest block _salt".split()


def prose(seed: int, words: int) -> str:
    """Generate random text in which each short word is frequent and each long word is rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with null, empty, blank, duplicate and very long texts, and null, duplicate and extreme IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, "ONE"),
        (-5, "Éa\u00a0b\u2028C 😀\x00\x1f İ"),
        (-6, prose(-6, 40)),
        (-6, prose(-6, 40)),
        (-7, prose(1007, 30)),
        (-7, prose(1008, 30)),
        (None, prose(1009, 30)),
        (None, None),
        (2**63 - 1, prose(1010, 70_000)),
        (-(2**63), "x" * 50_000),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(folder: Path, **rows: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])],
            schema,
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_corpus_table(folder: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def query_as_multiset(query: str, folder: str) -> Counter:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return to_multiset(connection.sql(query).fetchall())
