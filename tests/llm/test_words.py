"""Tests for word tokenization and hashing, using Python's string functions as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from loadwright.llm.words import Words
from tests.llm.texts import EDGE_CASE_TEXT_STRATEGY, words_of


@settings(deadline=None)
@given(
    strategies.lists(strategies.none() | EDGE_CASE_TEXT_STRATEGY, max_size=5),
    strategies.integers(1, 7),
)
def test_word_and_ngram_hashes_are_equal_iff_values_are_equal(texts, ngram_size):
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.spellings().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]
    assert words.counts.tolist() == list(map(len, expected))
    ngrams = [
        tuple(tokens[i : i + ngram_size])
        for tokens in expected
        for i in range(len(tokens) - ngram_size + 1)
    ]
    hashes = words.grams(ngram_size)[0].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a",
        "a\x00",
        "b",
        "b\x00",
    ]
    assert len(set(Words.between_spaces(pa.array([" ".join(variants)])).hashes)) == len(
        variants
    )


def test_normalised_words_preserve_original_character_offsets():
    texts = ["«İyi»", "ÉTÉ,\u00a0it’s—漢字。 ok"]
    words = Words.normalised(pa.array(texts))
    assert [word.decode() for word in words.spellings().to_pylist()] == [
        "iyi",
        "été",
        "it",
        "s",
        "漢",
        "字",
        "ok",
    ]
    word_indices = np.arange(len(words))
    spans = zip(
        words.text_of(word_indices), *words.character_spans(word_indices, word_indices)
    )
    assert [texts[text_index][start:stop] for text_index, start, stop in spans] == [
        "İyi",
        "ÉTÉ",
        "it",
        "s",
        "漢",
        "字",
        "ok",
    ]
