"""Test license detection against exhaustive search, and the LSH collision probability guarantee."""

import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.license_notices import LICENSE_TEMPLATES
from reelrank.llm.licenses import Bands, TemplateIndex, scan_licenses
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_corpus_table,
)

TEMPLATE_INDEX = TemplateIndex(LICENSE_TEMPLATES, 0.8, 0.9999)


def detect_licenses(*texts: str) -> list[list[str]]:
    return [
        [match["license"] for match in matches]
        for matches in TEMPLATE_INDEX.matches(pa.array(texts)).to_pylist()
    ]


def test_finds_verbatim_notices_in_typical_documents(spark, site):
    rows = read_corpus_table(site, "documents")
    actual = queries.license_notices(spark, site).collect()
    verbatim = {
        (doc_id, name)
        for doc_id, text in rows
        for name, notice in LICENSE_TEMPLATES
        if notice in text
    }
    assert (
        verbatim
        and {(row.doc_id, row.license) for row in actual if row.containment == 1}
        == verbatim
    )
    assert {row.doc_id for row in actual} == set(dict(rows))


def test_detects_every_notice_at_every_window_offset():
    for name, notice in LICENSE_TEMPLATES:
        texts = [
            f"{prose(offset, offset)} {notice} {prose(100 + offset, offset % 7 * 9)}"
            for offset in range(70)
        ]
        assert detect_licenses(*texts) == [[name]] * 70


def test_matches_minor_edits_but_not_scattered_or_unrelated_words():
    reworded = (
        LICENSE_TEMPLATES[4][1].replace("person", "party").upper().replace(" ", "\n * ")
    )
    scattered = (
        f"Licensed under the Apache {prose(1, 100)} the Apache License, Version 2.0."
    )
    fragments = ["All rights", "reserved. Released under the", "MIT License."]
    assert detect_licenses(
        reworded, scattered, "Licensed under the moon.", *fragments
    ) == [["MIT"], [], [], [], [], []]


@pytest.mark.parametrize("similarity", [0.01, 0.1, 0.4, 0.9])
def test_bands_meet_target_collision_probability(similarity):
    assert (
        Bands.guaranteeing(similarity, 0.9999).collision_probability(similarity)
        >= 0.9999
    )


def test_edge_case_documents_and_match_spans(spark):
    text = (
        f"😀 “All rights reserved” {prose(1, 100_000)} RELEASED UNDER THE MIT LICENSE"
    )
    actual_df = scan_licenses(
        make_documents_df(spark, [*make_edge_case_documents(), (1, text), (1, text)])
    )
    expected_notices = [
        (1, "LicenseRef-All-Rights-Reserved", 1.0, 3, 22),
        (1, "MIT", 1.0, len(text) - 30, len(text)),
    ]
    assert to_multiset(actual_df) == to_multiset(
        [
            *(
                (doc_id, None, None, None, None)
                for doc_id, _ in make_edge_case_documents()
            ),
            *expected_notices * 2,
        ]
    )


def test_handles_empty_inputs_and_rejects_short_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    assert (
        scan_licenses(make_documents_df(spark, [(1, "All rights reserved")]), [])
        .first()
        .license
        is None
    )
    assert detect_licenses("") == [[]]
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [("MIT", "MIT License")])
