"""Test license scanning: all templates, reworded notices, match spans, and banded versus full alignment."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from loadwright.llm.license_templates import TEMPLATES
from loadwright.llm.licenses import LicenseIndex, banded_smith_waterman, scan_licenses
from tests.helpers import create_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, apply_random_edits, random_text

INDEX = LicenseIndex()
SEQUENCES = strategies.lists(strategies.integers(0, 3), min_size=1, max_size=12)


def plain(template: str) -> str:
    return template.replace("{", "").replace("}", "").strip(" \n./")


def found_in(text: str) -> list[tuple[str, float, str]]:
    (matches,) = INDEX.scan(pa.array([text])).to_pylist()
    return [
        (match["license"], match["coverage"], text[match["start"] : match["stop"]])
        for match in matches
    ]


def test_each_template_yields_one_match_with_full_coverage():
    for name, template in TEMPLATES:
        notice = plain(template).upper().replace(" ", "\n * ")
        assert found_in(
            f"Été {random_text(name, 30)} {notice}. {random_text(1, 30)}"
        ) == [(name, 1, notice)]
        assert found_in(notice) == [(name, 1, notice)]


def test_reworded_notice_matches_with_lower_coverage():
    words = apply_random_edits(plain(TEMPLATES[0][1]), 1, 8).split()
    ((name, coverage, _),) = found_in(
        " ".join([*words[:30], "and three more", *words[30:50], *words[54:]])
    )
    assert name == "MIT" and 0.8 < coverage < 0.9


def test_notice_missing_required_words_does_not_match():
    assert (
        found_in(
            "Released under the Other License. Licensed under the Apache License, Version 1.0"
        )
        == []
    )
    assert (
        found_in(
            "Some rights reserved. Permission is hereby granted, free of charge, to nobody."
        )
        == []
    )


def test_reports_all_adjacent_notices():
    names = [
        name
        for name, _, _ in found_in(
            "All rights reserved. " * 300 + "Released under the MIT License"
        )
    ]
    assert names == ["All-Rights-Reserved"] * 300 + ["MIT"]


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_score_matches_full_smith_waterman(query, target):
    scores = np.zeros((len(query) + 1, len(target) + 1), int)
    for i, j in np.ndindex(len(query), len(target)):
        match_score = 2 if query[i] == target[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    score, pairs = banded_smith_waterman(np.array(query), np.array(target), 0, 12)
    assert score == scores.max() <= 2 * len(pairs)
    assert all(query[i] == target[j] for i, j in pairs)


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights",
        "reserved",
        f"{random_text('long', 100_000)} All rights reserved",
    ]
    rows = scan_licenses(
        create_df(spark, "text string, licenses int", [(text, 1) for text in texts]),
        INDEX,
    ).collect()
    assert [len(row.licenses) for row in rows] == [0] * (len(texts) - 1) + [1]
    assert scan_licenses(documents(spark, []), INDEX).collect() == []
    assert LicenseIndex([]).scan(pa.array(texts)).to_pylist() == [[]] * len(texts)


def test_rejects_template_too_short_to_match():
    with pytest.raises(ValueError, match="too short"):
        LicenseIndex([("MIT", "MIT")])
