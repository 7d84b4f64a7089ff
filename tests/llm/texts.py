"""Synthetic test texts and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "12 34 ...",
    "it's  they'll\n\n\u00a0 x\u2003\n y\u3000 \u0085 z ",
    "ÉCOLE İstanbul straße 日本語のテキスト 🙂🙂 \x00\x1c end.",
    "<|endoftext|> and,then.more",
    "x" * 5000,
]

# Generates strings that mix the characters and sequences that tokenizers split on.
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(
        [
            *"  \n\n\t.,'stl1é日🙂\u00a0\u2003\u3000\u0085\u180e\u200b\x1c\x00",
            "the",
            "ing",
            "'re",
            "<|endoftext|>",
        ]
    ),
    max_size=30,
).map("".join)


def random_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_remove_repeats(
    texts: Sequence[str | None], ngram_size: int
) -> list[list[str]]:
    tokenized = list(map(words_of, texts))
    ngrams = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    deduplicated = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
    return deduplicated


def shingles(text: str | None, ngram_size: int = 5) -> frozenset:
    words = words_of((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    )


def links(
    sets: Sequence[frozenset], threshold: float = 0.75
) -> dict[tuple[int, int], float]:
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    jaccard_scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in jaccard_scores.items()
        if score >= Fraction(str(threshold))
    }


def label_components(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels
