"""Test SimHash fingerprints, BK-trees and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelrank.llm import queries
from reelrank.llm.simhash import drop_near_duplicates, near_duplicates
from reelrank.llm.simhash.bk_trees import Forest
from reelrank.llm.simhash.components import connected_components
from reelrank.llm.simhash.links import build_block_masks, find_similarity_edges
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_corpus_table,
)
from tests.sites import settings


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, {b}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_near_duplicate_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    component_by_fingerprint = {
        value: component
        for component in classes(
            find_near_duplicate_pairs(value for _, value in fingerprints)
        )
        for value in component
    }

    def get_min_doc_id(fingerprint: int) -> int | None:
        component = component_by_fingerprint.get(fingerprint, {fingerprint})
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in component and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return np.array(fingerprints, np.uint64)


def test_typical_documents_match_brute_force(spark, site):
    expected = expected_components(read_corpus_table(site, "documents"))
    assert to_multiset(queries.simhash_components(spark, site)) == to_multiset(
        [
            (doc_id, f"{fingerprint:016x}", component)
            for doc_id, fingerprint, component in expected
        ]
    )


def test_deduplicates_edge_case_documents_to_one_per_component(spark):
    overlapping_rows = [(doc_id, prose(1, 600 + 10 * doc_id)) for doc_id in range(40)]
    rows = [
        *make_edge_case_documents(),
        *overlapping_rows,
        *((doc_id, prose(2, 50)) for doc_id in range(100, 140)),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = expected_components(rows)
    assert to_multiset(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in near_duplicates(docs_df).collect()
        ]
    ) == to_multiset(expected)
    representatives = {
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    }
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in representatives]
    )


def test_empty_input(spark):
    assert near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 4, 9, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(400)
    offsets = np.array([0, 1, 3, 150, 400])
    forest = Forest.grow(offsets, fingerprints)
    tree_ids = np.arange(400) % 4
    match_batches = forest.search(fingerprints, tree_ids, radius)
    actual = [
        (query_id, forest.fingerprints[node])
        for query_ids, nodes in match_batches
        for query_id, node in zip(query_ids, nodes)
    ]
    tree_members = np.split(fingerprints, offsets[1:-1])
    expected = [
        (query_id, b)
        for query_id, a in enumerate(fingerprints)
        for b in tree_members[tree_ids[query_id]]
        if int(a ^ b).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_four_bit_flips_leave_at_least_one_block_unchanged(fingerprints):
    masks = build_block_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_oversized_buckets_preserve_connectivity(spark, any_limits):
    fingerprints = make_clustered_fingerprints(300).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    assert classes(
        find_similarity_edges(fingerprints_df, 4, tree_nodes=3).collect()
    ) == classes(find_near_duplicate_pairs(fingerprints))


def test_chain_and_star_components_spanning_multiple_batches(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((1000, n) for n in range(1001, 1100)),
        (5000, 5000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        roots = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    components = {
        frozenset(node for node, node_root in roots if node_root == root)
        for _, root in roots
    }
    assert components == classes(edges) and len(roots) == 162
