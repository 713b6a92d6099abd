"""Tests for SimHash, BK-trees and connected components against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from footfall.llm import simhash
from footfall.llm.bk_tree import BKTree
from footfall.llm.components import connected_components
from footfall.operators import joins
from footfall.sources.tables import create_local_df
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.support import assert_same_rows, physical_plan, collect_rows


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near_duplicate_components(values, radius=2):
    return components(
        values,
        (pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius),
    )


@pytest.fixture(scope="module")
def corpus():
    original = random_text(1, 900).split()
    edited = [
        " ".join([*original[: 9 * i], "changed", *original[9 * i + 1 :]])
        for i in range(40)
    ]
    texts = [
        *edited,
        " ".join(original).upper(),
        "one",
        "ONE  two",
        "one\ntwo",
        "a b c d",
        random_text(2, 900),
    ]
    rows = [
        *(make_document_row(100 - i, text) for i, text in enumerate(texts)),
        *edge_case_rows(),
        make_document_row(None, "alone"),
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    component_by_fp = near_duplicate_components(set(fingerprints))
    groups = [
        [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in component_by_fp[fp]
        ]
        for fp in fingerprints
    ]
    group_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in groups
    ]
    assert max(len(component) for component in component_by_fp.values()) > 5
    return rows, [
        (row[0], fp, group_id, len(group))
        for row, fp, group_id, group in zip(rows, fingerprints, group_ids, groups)
    ]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    rows, expected = corpus
    assert_same_rows(simhash.group_near_duplicates(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows, expected = corpus
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert physical_plan(deduplicated_df).count("Exchange ") == 2
    assert_same_rows(
        deduplicated_df,
        {
            row
            for row, group_row in zip(collect_rows(docs_df), expected)
            if group_row[0] == group_row[2]
        },
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"), [(2**24, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_sharding_dense_cluster_preserves_connectivity(spark, broadcast_bytes, join):
    rng = random.Random(1)
    centre = -0x1234_5678_9ABC_DEF0
    masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(600)
    )
    values = {centre ^ mask for mask in masks} | {0, -(2**63)}
    fingerprints_df = create_local_df(spark, zip(values), "fingerprint bigint")
    edges_df = simhash.link_fingerprints(
        fingerprints_df, shard_size=64, broadcast_bytes=broadcast_bytes
    )
    assert join in physical_plan(edges_df)
    assert components(values, collect_rows(edges_df)) == near_duplicate_components(
        values
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 120)),
        (7, 7),
        (300, 300),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 120), 199]),
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges * 2, "a bigint, b bigint")),
        expected,
    )


def test_salting_preserves_edges_of_high_degree_nodes(spark, monkeypatch, configure):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = spark.range(1, 600, numPartitions=4).selectExpr(
        "id", "if(id < 300, 150L, 1000L) AS hub"
    )
    expected = [
        *((node, 1) for node in range(2, 300)),
        *((node, 300) for node in [*range(301, 600), 1000]),
    ]
    assert_same_rows(connected_components(edges_df), expected)


@settings(deadline=None)
@given(
    st.lists(st.integers(-40, 40), min_size=1, unique=True),
    st.lists(st.integers(-40, 40)),
    st.integers(0, 4),
)
def test_bk_tree_radius_search_matches_brute_force(nodes, probes, radius):
    actual = BKTree.build(np.array(nodes)).search(np.array(probes, np.int64), radius)
    expected = [
        (probe, node)
        for probe in probes
        for node in nodes
        if hamming_distance(probe, node) <= radius
    ]
    assert sorted(zip(*actual)) == sorted(expected)
