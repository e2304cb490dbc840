"""Write pages to WARC files, each compressed as a single gzip stream."""

import gzip
from collections.abc import Iterator
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, nullif, sha1

from reelrank.llm.corpus import size_aware_join, text_or_empty
from reelrank.llm.warc.records import build_page_record
from reelrank.llm.warc.storage import published
from reelrank.sources.files import Folder
from reelrank.sources.scratch import materialize

# Below this size a revisit record saves too little to be worth the indirection.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
ROWS_PER_BATCH = 256


def write_pages(
    pages: DataFrame,
    target: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row of ``pages`` to the empty directory ``target``, and return each archive's ``path``.

    The payload is ``html`` encoded as UTF-8. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` is written as a response and the rest as revisits. An
    archive rolls over once it reaches ``archive_bytes`` uncompressed; records are never split across archives.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Null ids sort lowest.
    Rows tied for the largest id are all written as responses, and duplicate rows produce duplicate records.
    Other columns are ignored, and empty input produces no archives.
    """
    output_dir = require_empty_directory(pages, target)
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumns(
        {"digest": sha1("payload"), "size": length("payload")}
    )
    digest_groups = payloads.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    duplicate_digests = digest_groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    ).filter("pages > 1")
    records = size_aware_join(
        payloads, duplicate_digests.drop("pages"), "digest", "left", length("digest")
    )
    records = records.withColumn("original", nullif("original", "page_id"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
        )
        pending_records = (
            build_page_record(**row, date=date)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for file_index, first_record in zip(count(), pending_records):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            with published(path) as file, gzip.GzipFile(
                "", "wb", compression_level, file, mtime=0
            ) as stream:
                bytes_written = 0
                for record in chain([first_record], pending_records):
                    bytes_written += stream.write(record)
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    return materialize(records.mapInArrow(write_partition, "path string"))


def require_empty_directory(df: DataFrame, target: str) -> str:
    """Return the URI of ``target`` without a trailing slash.

    Raises ``FileExistsError`` if it has non-hidden files, which could be overwritten or mixed with the output.
    """
    folder = Folder(df.sparkSession.sparkContext, target)
    if folder.names("[!.]*"):
        raise FileExistsError(f"{folder.uri} is not empty")
    return folder.uri
