"""Test the Jaccard similarity join against a brute-force all-pairs comparison in Python."""

import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from loadwright.llm import jaccard
from loadwright.llm.components import connected_components
from loadwright.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.helpers import row_multiset, create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    links,
    random_text,
    shingles,
    label_components,
)

TOKENS = strategies.sets(strategies.integers(0, 30), min_size=1)


def assert_matches_reference(spark, scratch, texts, threshold=0.75, width=5):
    sets = [shingles(text, width) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        label_components(len(sets), links(sets, threshold)),
    )
    assert row_multiset(
        find_near_duplicate_groups(documents(spark, texts), scratch, threshold, width)
    ) == row_multiset(expected)


@pytest.mark.usefixtures("tiny_batches")
def test_groups_transitive_matches_borderline_pairs_and_edge_cases(spark, scratch):
    words = random_text("chain", 400).split()
    long_text = random_text("long", 60_000, 10**6)
    chain = [" ".join(words[start : start + 60]) for start in range(0, 320, 8)]
    random.Random(1).shuffle(chain)
    at_threshold = [
        "a b c d e f g h",
        "A B C D E F G",
        "É b c d e f g",
        "é b c d e f g",
        "p q",
        "P\tq",
        "q p",
    ]
    variants = [
        apply_random_edits(random_text(n % 4, 100), n, 1 + n % 3) for n in range(60)
    ]
    assert_matches_reference(
        spark,
        scratch,
        [
            *chain,
            *at_threshold,
            *variants,
            *EDGE_CASE_TEXTS,
            long_text,
            apply_random_edits(long_text, 0, 500),
        ],
    )


@pytest.mark.usefixtures("tiny_batches")
def test_finds_matches_between_non_pivot_documents(spark, scratch):
    assert_matches_reference(
        spark,
        scratch,
        [random_text(n, 5 + n % 7, 18) for n in range(260)],
        threshold=0.7,
        width=1,
    )


def test_large_near_duplicate_group_verifies_about_one_pair_per_member(
    spark, scratch, monkeypatch
):
    pair_counts = []
    original_verified = jaccard._SimilarityJoin.verified

    def verified_spy(join, pairs):
        pair_counts.append(pairs.row_count)
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", verified_spy)
    base = random_text("base", 150)
    assert_matches_reference(
        spark,
        scratch,
        [base] * 100 + [apply_random_edits(base, n, 2) for n in range(400)],
    )
    assert sum(pair_counts) <= 800


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, scratch):
    texts = [random_text(n % 90, 4 + n % 5, 12) for n in range(120)] + [None, ""]
    sets = [shingles(text, 1) for text in texts]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    members, pairs = find_similar_pairs(
        documents(spark, texts), scratch, threshold=0.6, width=1
    )
    assert row_multiset(members) == row_multiset(enumerate(canonical_ids))
    edges = links(sets, 0.6).items()
    assert row_multiset(pairs) == row_multiset(
        (a, b, score)
        for (a, b), score in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_keys(spark, scratch):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    rows = [
        (None, text_a, 0),
        (4, text_a, 1),
        (4, text_a, 1),
        (4, text_b, 2),
        *[(None, "x", None)] * 2,
        *[(9, None, 3)] * 2,
    ]
    deduped_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string, row int", rows), scratch
    )
    assert row_multiset(deduped_df) == row_multiset(
        [(4, text_a, 1), (4, text_b, 2), (None, "x", None), *[(9, None, 3)] * 2]
    )


def test_empty_table(spark, scratch):
    assert find_near_duplicate_groups(documents(spark, []), scratch).collect() == []


@settings(deadline=None, max_examples=500)
@given(TOKENS, TOKENS, strategies.integers(1, 12))
def test_suffix_filter_has_no_false_negatives(x, y, min_overlap):
    overlap = jaccard._filtered_overlap(
        np.array(sorted(x)), np.array(sorted(y)), min_overlap
    )
    assert overlap == len(x & y) or overlap == 0 and len(x & y) < min_overlap


def test_connected_components_of_shuffled_path_and_star_graphs(spark, scratch):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, node) for node in range(50, 100)),
        (50, 99),
        (45, 45),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(label_components(100, edges))
        if node != root
    ]
    assert row_multiset(
        connected_components(create_df(spark, "a long, b long", edges), scratch)
    ) == row_multiset(expected)
