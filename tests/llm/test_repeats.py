"""Test substring deduplication against a brute-force count of all word windows in Python."""

import re

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import blocks, repeats
from loadwright.llm.repeats import remove_repeats
from loadwright.llm.words import Words
from tests.helpers import row_multiset, create_df, session_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    reference_remove_repeats,
    words_of,
)


def assert_matches_reference(spark, scratch, texts, window):
    rows = (
        remove_repeats(documents(spark, texts).repartition(3), scratch, window)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, expected in zip(
        rows, texts, reference_remove_repeats(texts, window), strict=True
    ):
        assert words_of(row.text) == expected
        assert (row.repeats.n_words, row.repeats.n_removed) == (
            len(words_of(text)),
            len(words_of(text)) - len(expected),
        )
        assert (
            sum(len(words_of(text[start:stop])) for start, stop in row.repeats.spans)
            == row.repeats.n_removed
        )
        assert row.repeats.n_removed or row.text == text


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(
    ("window", "vocabulary", "per_block"), [(1, 3000, 1), (4, 7, 2), (12, 2, 1)]
)
def test_dense_and_overlapping_repeats(
    spark, scratch, monkeypatch, window, vocabulary, per_block
):
    monkeypatch.setattr(blocks, "_batches_per_block", lambda docs: per_block)
    assert_matches_reference(
        spark,
        scratch,
        [random_text(n, n, vocabulary) for n in range(70)] + EDGE_CASE_TEXTS,
        window,
    )


def test_handles_duplicates_shared_passages_and_long_text(spark, scratch):
    base = random_text("base", 300)
    passage = random_text("passage", 35)
    texts = [
        *[base] * 40,
        *(apply_random_edits(base, n, 3) for n in range(20)),
        f"{random_text('long', 150_000, 10**6)} {passage}",
        "é\n" + passage.replace(" ", " \t\n"),
        f"{random_text('twice', 40)} between {random_text('twice', 40)}",
        *[f"{random_text(n, 9)} {random_text('one short', 34)}" for n in range(2)],
        "again " * 36,
        "once " * 35,
    ]
    assert_matches_reference(spark, scratch, texts, 35)


def test_window_does_not_cross_document_boundaries(spark, scratch):
    texts = ["x a b", "c d y", "a b c d", "a b c d"]
    assert [
        row.text
        for row in remove_repeats(
            documents(spark, texts).coalesce(1), scratch, 4
        ).collect()
    ] == [
        *texts[:2],
        "",
        "",
    ]


def test_allows_null_or_duplicate_ids_and_preserves_extra_columns(spark, scratch):
    schema = "doc_id long, body string, text int, block string, report int, `c0.x` int, repeats int"
    rows = [
        (None, "p q\nr s", 1, None, 2, 3, 4),
        *[(7, "z p q", None, "b", None, None, None)] * 2,
    ]
    deduped_df = remove_repeats(create_df(spark, schema, rows), scratch, 2, text="body")
    assert deduped_df.columns == re.findall(r"`?([\w.]+)`? \w+", schema)
    assert row_multiset(deduped_df.drop("repeats")) == row_multiset(
        [(None, "r s", 1, None, 2, 3), *[(7, "", None, "b", None, None)] * 2]
    )


def test_preserves_extra_columns_of_any_type_in_non_utc_session(spark, scratch):
    extra_cols = [
        "TIMESTAMP '2025-03-30 02:30'",
        "array(TIMESTAMP '2025-01-01')",
        "map(1, 'a')",
        "NULL",
        "1.5BD",
        "X'00'",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        docs = documents(spark, ["a", None]).selectExpr("*", *extra_cols)
        assert (
            remove_repeats(docs, scratch).drop("repeats").orderBy("doc_id").collect()
            == docs.collect()
        )


def test_empty_table(spark, scratch):
    assert remove_repeats(documents(spark, []), scratch).collect() == []


def test_confirms_only_true_repeats_across_multiple_automata(monkeypatch):
    monkeypatch.setattr(repeats, "_WORDS_PER_AUTOMATON", 4)
    words = Words.between_spaces(pa.array(["a b c d a b e f"]))
    phrases = pa.table(
        {
            "phrase": [b"a b", b"c d", b"e g", b"e\nf"],
            "is_own": [True, True, False, False],
        }
    )
    assert np.concatenate(
        list(repeats._find_occurrences(words, phrases, 2))
    ).tolist() == [0, 4, 6]
