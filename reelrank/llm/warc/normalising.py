"""Convert single-stream gzip archives into archives with one gzip member per record and an offset index.

A single gzip stream is not splittable: one task must read it from the start. Normalised archives support
random access and can be split across tasks at any record boundary.
"""

import gzip
import json
import posixpath
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha1, substring

from reelrank.limits import MAX_PARTITIONS
from reelrank.llm.warc.records import (
    RECORD_END,
    MalformedArchiveError,
    read_block,
    read_header,
)
from reelrank.llm.warc.storage import open_file, published
from reelrank.llm.warc.writing import require_empty_directory
from reelrank.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
# Makes zlib wrap the compressed data in a gzip header and trailer.
GZIP_WBITS = 16 + zlib.MAX_WBITS
REPORT_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("path", pa.string()),
        ("records", pa.int64()),
        ("error", pa.string()),
    ]
)


def list_archives(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list the ``path`` of each ``*.warc.gz`` file under ``source`` without opening any files."""
    files = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.load(source).select("path")


def normalise_archives(
    archives: DataFrame, target: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the archives in column ``path`` into the empty directory ``target``, each with a sidecar index.

    Each file is decompressed in one streaming pass, so neither files nor records need to fit in memory. Input
    gzip members need not align with records. Headers and blocks are copied byte for byte. Returns one row per
    file with its ``source``, output ``path``, number of ``records`` and ``error``.

    A corrupt file is not rewritten and reports only its ``source`` and ``error``. Null paths are skipped, paths
    are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    output_dir = require_empty_directory(archives, target)
    source_paths = archives.select("path").dropna().distinct()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Prefix a hash of the source path, since files in different directories may share a name.
                output_path = (
                    f"{output_dir}/{row['tag']}-{posixpath.basename(row['path'])}"
                )
                yield pa.RecordBatch.from_pylist(
                    [_normalise_file(row["path"], output_path, compression_level)],
                    REPORT_SCHEMA,
                )

    hashed_paths = source_paths.withColumn("tag", substring(sha1("path"), 1, 16))
    partitioned_paths = hashed_paths.repartitionByRange(
        min(max(1, source_paths.count()), MAX_PARTITIONS), "path"
    )
    return materialize(
        partitioned_paths.mapInArrow(
            normalise_partition,
            "source string, path string, records long, error string",
        )
    )


def _normalise_file(source: str, output_path: str, compression_level: int) -> dict:
    record_count = 0
    try:
        # The index is committed last, so its presence means the archive is complete.
        with open_file(source) as file, published(
            output_path + INDEX_SUFFIX
        ) as index, published(output_path) as archive:
            for entry in _write_gzip_members(
                gzip.GzipFile(fileobj=file, mode="rb"), archive, compression_level
            ):
                index.write(
                    json.dumps(
                        {"archive": posixpath.basename(output_path), **entry}
                    ).encode()
                    + b"\n"
                )
                record_count += 1
    except (MalformedArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as error:
        return {"source": source, "error": str(error)}
    return {"source": source, "path": output_path, "records": record_count}


def _write_gzip_members(
    stream: BinaryIO, archive: BinaryIO, compression_level: int
) -> Iterator[dict]:
    """Write each record of ``stream`` as a gzip member, and yield its index entry."""
    offset = 0
    while (header := read_header(stream)) is not None:
        compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
        length = archive.write(compressor.compress(header.raw))
        for chunk in read_block(stream, header):
            length += archive.write(compressor.compress(chunk))
        length += archive.write(compressor.compress(RECORD_END) + compressor.flush())
        yield {
            "offset": offset,
            "length": length,
            "record_type": header.fields.get("warc-type"),
            "record_id": header.fields.get("warc-record-id"),
            "url": header.fields.get("warc-target-uri"),
        }
        offset += length
