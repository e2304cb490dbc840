"""Read normalised archives using their offset indexes."""

import gzip
import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.corpus import size_aware_join
from reelrank.llm.warc.normalising import INDEX_SCHEMA, INDEX_SUFFIX
from reelrank.llm.warc.records import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    extract_payload,
    read_block,
    read_header,
)
from reelrank.llm.warc.storage import BUFFER_BYTES, open_file
from reelrank.llm.words import slice_by_size
from reelrank.operators.arrays import column_to_numpy
from reelrank.sources.files import Folder
from reelrank.sources.scratch import materialize

# Target number of compressed bytes to read per output batch.
BATCH_BYTES = 4 << 20
RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("refers_to_record", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_index(spark: SparkSession, source: str) -> DataFrame:
    """Return the archive ``path``, ``offset``, ``length``, type, id and URL of each record in directory ``source``."""
    folder = Folder(spark.sparkContext, source)
    if folder.exists("."):
        entries = spark.read.json(
            folder.uri, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
        )
    else:
        entries = spark.createDataFrame([], INDEX_SCHEMA)
    return entries.select(
        concat(lit(f"{folder.uri}/"), "archive").alias("path"), *entries.columns[1:]
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index``, including payloads. Filter the index first to read a subset."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                column_to_numpy(batch["length"]), BATCH_BYTES
            ):
                for path, entries in groupby(
                    batch[row_slice].to_pylist(), itemgetter("path")
                ):
                    with io.BufferedReader(open_file(path), BUFFER_BYTES) as file:
                        records = [
                            _read_record_at(file, entry["offset"], entry["length"])
                            for entry in entries
                        ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return index.select("path", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def compute_payload_digests(records: DataFrame) -> DataFrame:
    """Compute the size and SHA-1 of each page's full payload from the archived bytes.

    A revisit inherits both from the response it references, whose page id is returned as ``refers_to``. They
    are null if that response is missing from ``records``. Other record types are dropped.
    """
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = materialize(records.withColumns(payload_columns).drop("payload", "url"))
    responses = records.where(col("record_type") == RESPONSE)
    revisits = records.where(col("record_type") == REVISIT).select(
        "page_id", "record_type", col("refers_to_record").alias("record_id")
    )
    referenced = responses.join(
        revisits.select("record_id").distinct(), "record_id", "semi"
    )
    originals = referenced.select(
        "record_id", col("page_id").alias("refers_to"), *payload_columns
    ).dropDuplicates(["record_id"])
    resolved = size_aware_join(
        revisits, originals, "record_id", "left", 2 * octet_length("record_id")
    )
    return responses.select("page_id", *payload_columns, "record_type").unionByName(
        resolved.drop("record_id"), True
    )


def _read_record_at(file: io.BufferedReader, offset: int, length: int) -> dict:
    file.seek(offset)
    stream = io.BytesIO(gzip.decompress(file.read(length)))
    header = read_header(stream)
    page_id = header.fields.get(PAGE_ID_FIELD.lower())
    return {
        "record_id": header.fields.get("warc-record-id"),
        "record_type": header.fields.get("warc-type"),
        "page_id": None if page_id is None else int(page_id),
        "url": header.fields.get("warc-target-uri"),
        "refers_to_record": header.fields.get("warc-refers-to"),
        "payload": extract_payload(header, b"".join(read_block(stream, header))),
    }
