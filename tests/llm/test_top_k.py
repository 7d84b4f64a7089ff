"""Test exact top-k vector search against brute-force scoring and sorting in Python."""

import random
from math import inf, nan

import pytest

from loadwright.llm.top_k import top_k
from tests.helpers import row_multiset, create_df

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def best(queries, rows, k, skip_own=True):
    for query_id, query_vector in queries:
        candidates = [
            (key, vector) for key, vector in rows if key != query_id or not skip_own
        ]
        scored = [
            (-sum(a * b for a, b in zip(query_vector, vector)), key)
            for key, vector in candidates
        ]
        yield from (
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(sorted(scored)[:k], start=1)
        )


@pytest.mark.parametrize("skip_own", [True, False])
def test_breaks_ties_across_blocks_shards_and_merge_levels(spark, skip_own):
    rng = random.Random(4)
    rows = [
        (key, [1, 1, 1] if key % 3 == 0 else rng.choices(range(-2, 3), k=key % 5))
        for key in range(-20, 200)
    ]
    vectors_df = create_df(spark, INTEGER_VECTOR_SCHEMA, rows + rows[:9])
    queries_df = vectors_df.where("vec_id % 7 = 0")
    result_df = top_k(
        queries_df,
        vectors_df,
        12,
        skip_own=skip_own,
        block_size=9,
        shard_size=25,
        fan_in=3,
    )
    assert row_multiset(result_df) == row_multiset(
        best([row for row in rows if row[0] % 7 == 0], rows, 12, skip_own)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]
    vectors_df = create_df(spark, INTEGER_VECTOR_SCHEMA, rows)
    assert row_multiset(top_k(vectors_df, vectors_df, 5)) == row_multiset(
        best(rows, rows, 5)
    )
    overflow_df = create_df(
        spark, INTEGER_VECTOR_SCHEMA, [(1, [2**62]), (2, [-(2**62)])]
    )
    assert [row.score for row in top_k(overflow_df, overflow_df, 1).collect()] == [
        1 - 2**63
    ] * 2


def test_excludes_invalid_vectors(spark):
    valid = [("a", [0.5, 1.0]), ("b", [2.0, -0.25]), ("c", [])]
    invalid = [
        (None, [1.0]),
        ("d", None),
        ("e", [None, 1.0]),
        ("f", [nan]),
        ("g", [-inf]),
    ]
    vectors_df = create_df(
        spark,
        "vec_id string, embedding array<float>, score int",
        [(*row, 0) for row in valid + invalid],
    )
    assert row_multiset(
        top_k(vectors_df, vectors_df, 5, block_size=1, shard_size=1)
    ) == row_multiset(best(valid, valid, 5))


def test_empty_inputs_and_single_row_return_no_neighbors(spark):
    single_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [])
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
