"""Test that WARC archives round-trip exactly and that the archive query matches SQL."""

import gzip
import json
import random
from pathlib import Path

import pytest

from reelrank.llm import queries, queries_sql
from reelrank.llm.warc.normalising import (
    INDEX_SUFFIX,
    list_archives,
    normalise_archives,
)
from reelrank.llm.warc.reading import read_index, read_records
from reelrank.llm.warc.writing import write_pages
from tests.llm.texts import (
    to_multiset,
    query_as_multiset,
    prose,
    with_conflicting_columns,
    write_corpus,
)

SHARED = "é" * 500
LOOKS_LIKE_A_RECORD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://copy.example/{page_id}", SHARED)
        for page_id in range(100, 160)
    ),
    (159, "http://copy.example/159", SHARED),
    (100, None, SHARED),
    (None, "http://a.example/", SHARED),
    (None, None, None),
    (1, "http://a.example/\r\nWARC-Type: revisit", LOOKS_LIKE_A_RECORD),
    (2, "", ""),
    (3, "http://a.example/好 x", "y" * 999),
    (4, "http://a.example/", "y" * 999),
    (-(2**63), "http://a.example/", prose(1, 300_000)),
]


def make_external_warc_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n http://folded.example/\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_typical_pages_match_sql(spark, site):
    assert to_multiset(queries.archive_pages(spark, site)) == query_as_multiset(
        queries_sql.ARCHIVED_PAGES, site
    )


def test_edge_case_pages_match_sql(spark, tmp_path, any_limits):
    corpus_dir = write_corpus(tmp_path, pages=EDGE_CASE_PAGES)
    actual = queries.archive_pages(spark, corpus_dir).collect()
    assert to_multiset(actual) == query_as_multiset(
        queries_sql.ARCHIVED_PAGES, corpus_dir
    )
    assert [row.refers_to for row in actual if row.record_type == "revisit"] == [
        159
    ] * 61


def test_empty_input(spark, tmp_path):
    assert queries.archive_pages(spark, write_corpus(tmp_path)).count() == 0


def test_payloads_round_trip_through_small_archives_and_overwrite_is_rejected(
    spark, tmp_path
):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, "page_id long, url string, html string")
    )
    archives_df = write_pages(
        pages_df.coalesce(1),
        str(tmp_path / "streams"),
        min_revisit_bytes=1 << 30,
        archive_bytes=30_000,
    )
    assert archives_df.count() > 2
    normalise_archives(archives_df.union(archives_df), str(tmp_path / "members"))
    records_df = read_records(read_index(spark, str(tmp_path / "members"))).select(
        "page_id", "payload"
    )
    assert to_multiset(records_df) == to_multiset(
        [(page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES]
    )
    with pytest.raises(FileExistsError):
        normalise_archives(archives_df, str(tmp_path / "members"))


def test_normalises_external_archives_to_one_gzip_member_per_record(spark, tmp_path):
    random_payload = random.Random(0).randbytes(3 << 20)
    records = [
        make_external_warc_record("warcinfo", b"x: y"),
        make_external_warc_record("resource", random_payload),
        make_external_warc_record("metadata", b""),
    ]
    warc_bytes = b"".join(records)
    source = tmp_path / "a crawl"
    target = tmp_path / "out 100%"
    (source / "later").mkdir(parents=True)
    (source / "one.warc.gz").write_bytes(gzip.compress(warc_bytes, 1))
    (source / "later" / "one.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:150]) + gzip.compress(warc_bytes[150:], 1)
    )
    # These three archives are intentionally corrupt.
    (source / "cut.warc.gz").write_bytes(gzip.compress(warc_bytes, 1)[:-100])
    (source / "short.warc.gz").write_bytes(gzip.compress(warc_bytes[:500]))
    (source / "plain.warc.gz").write_bytes(b"no gzip")

    report = normalise_archives(
        list_archives(spark, str(source)), str(target)
    ).collect()
    assert {Path(row.source).name for row in report if row.error} == {
        "cut.warc.gz",
        "short.warc.gz",
        "plain.warc.gz",
    }
    assert [row.records for row in report if not row.error] == [3, 3]
    assert (
        len(archives := list(target.glob("*.warc.gz"))) == 2
        and len(list(target.iterdir())) == 4
    )
    for archive in archives:
        content, index_lines = (
            archive.read_bytes(),
            Path(f"{archive}{INDEX_SUFFIX}").read_text().splitlines(),
        )
        members = [
            content[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index_lines)
        ]
        assert (
            b"".join(members) == content
            and list(map(gzip.decompress, members)) == records
        )
    resources_df = read_records(
        read_index(spark, str(target)).filter("record_type = 'resource'")
    )
    assert to_multiset(resources_df.select("url", "payload")) == {
        ("http://folded.example/", random_payload): 2
    }
