"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed letter n-grams. Each language's training
vectors are clustered with spherical k-means, since a single centroid poorly represents varying text lengths,
scripts and registers. Texts that are too far from their nearest centroid are rejected.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from loadwright.functions.columns import column
from loadwright.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    to_contiguous_array,
)
from loadwright.llm.execution import configure_session
from loadwright.llm.samples import sampling_metadata, sample_per_label

UNDETERMINED = "und"

# Number of texts held in memory as dense vectors at a time.
_TEXT_BATCH_SIZE = 32

# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    Document frequencies are computed over all training texts. Centroids are fitted on up to ``sample_rows``
    texts or ``sample_bytes`` per language. A centroid's rejection threshold is ``slack`` times the
    ``outlier_share`` quantile of its cluster members' cosine similarities.
    """

    longest_gram: int = 3
    feature_bits: int = 13
    centroids: int = 4
    iterations: int = 10
    sample_rows: int = 1500
    sample_bytes: int = 8 << 20
    outlier_share: float = 0.02
    slack: float = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights, plus each centroid's language, vector and minimum accepted cosine similarity."""

    settings: LanguageSettings
    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """See ``identify_languages``."""
        # Column 0 represents UNDETERMINED. It is selected only if there are no letters or no centroids.
        similarities = np.empty((len(texts), 1 + len(self.languages)), np.float32)
        offset = 0
        for counts in _count_ngrams(texts, self.settings):
            batch_scores = similarities[offset : offset + len(counts)]
            offset += len(counts)
            batch_scores[:, 0] = np.where(counts.any(axis=1), -1, 0)
            batch_scores[:, 1:] = (
                _tfidf_vectors(counts, self.weights) @ self.centroids.T
            )
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1).astype(np.float64)
        languages = pa.array([UNDETERMINED, *self.languages]).take(nearest)
        return to_struct_array(
            lang=languages,
            score=scores,
            rejected=scores < np.append(np.inf, self.floors)[nearest],
        )


def fit_languages(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on rows with non-null ``text`` and ``label``. If there are none, the model has no languages."""
    configure_session(docs.sparkSession)
    examples = docs.select(
        column(text).cast("string").alias("text"),
        column(label).cast("string").alias("label"),
    )
    examples = examples.where("text IS NOT NULL AND label IS NOT NULL")
    weights = _compute_idf(examples.select("text"), settings)
    metadata = examples.select("label", *sampling_metadata(col("text")))
    clusters = (
        sample_per_label(
            examples, metadata, settings.sample_rows, settings.sample_bytes
        )
        .groupBy("label")
        .applyInArrow(
            lambda sample: _fit_centroids(sample, weights, settings),
            "label string, floor float, vector array<float>",
        )
        .toArrow()
        .sort_by("label")
    )
    centroids = from_lists(clusters["vector"])[0].reshape(-1, len(weights))
    return LanguageModel(
        settings,
        weights,
        clusters["label"].to_pylist(),
        centroids,
        clusters["floor"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language"
) -> DataFrame:
    """Add an ``output`` struct with the nearest centroid's lang, its cosine similarity score and a rejected flag.

    Texts that are null or have no letters are labeled ``und``, scored 0 and rejected, as are all texts if the
    model has no languages. Ties go to the language that sorts first. Long texts are not truncated, duplicate
    rows are preserved, and an existing ``output`` column is replaced. No shuffle is required.
    """
    configure_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    identify_udf = arrow_udf(
        lambda texts: broadcast_model.value.identify(texts),
        "lang string, score double, rejected boolean",
    )
    return docs.withColumn(output, identify_udf(column(text).cast("string")))


@cache
def _build_letter_hashes() -> np.ndarray:
    """Build a lookup table from each code point to the hash of its lowercase form, or 0 for non-letters."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(codes), dtype=np.uint32).view("U1"))
    )
    codes[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    codes *= _HASH_MULTIPLIER
    return codes ^ codes >> 15


def _count_ngrams(texts: pa.Array, settings: LanguageSettings) -> Iterator[np.ndarray]:
    """Yield a text-by-feature count matrix per batch. Consecutive non-letters count as one separator."""
    texts = to_contiguous_array(texts).fill_null("")
    num_features = 1 << settings.feature_bits
    padding = " " * settings.longest_gram
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = texts.slice(start, _TEXT_BATCH_SIZE)
        joined = padding.join(["", *batch.to_pylist(), ""])
        codes = _build_letter_hashes().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        offsets = lengths_to_offsets(pc.utf8_length(batch).to_numpy() + len(padding))
        keep_mask = codes != 0
        keep_mask[1:] |= codes[:-1] != 0
        keep_mask[offsets[:, None] + np.arange(len(padding))] = True
        positions = np.flatnonzero(keep_mask)
        codes = codes[positions]
        row_offsets = np.repeat(
            np.arange(len(batch), dtype=np.uint32) * num_features,
            np.diff(positions.searchsorted(offsets)),
        )
        hashes = np.zeros(len(row_offsets), np.uint32)
        flat_indices = []
        for shift in range(settings.longest_gram):
            hashes = (
                hashes + codes[shift : shift + len(row_offsets)]
            ) * _HASH_MULTIPLIER
            flat_indices.append(row_offsets + (hashes >> (32 - settings.feature_bits)))
        counts = np.bincount(
            np.concatenate(flat_indices), minlength=len(batch) * num_features
        ).reshape(-1, num_features)
        # N-grams containing only separators hash to 0.
        counts[:, 0] = 0
        yield counts


def _tfidf_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts.astype(np.float32)) * weights)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    )


def _compute_idf(texts: DataFrame, settings: LanguageSettings) -> np.ndarray:
    num_features = 1 << settings.feature_bits

    def count_partition_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_features, np.int64)
        num_docs = 0
        for batch in batches:
            num_docs += len(batch)
            for counts in _count_ngrams(batch["text"], settings):
                doc_freqs += (counts > 0).sum(axis=0, dtype=np.uint8)
        yield pa.record_batch(
            {
                "feature": np.arange(num_features),
                "holders": doc_freqs,
                "total": np.full(num_features, num_docs),
            }
        )

    grouped_counts = texts.mapInArrow(
        count_partition_frequencies, "feature long, holders long, total long"
    ).groupBy("feature")
    idf_table = grouped_counts.agg(
        expr("1 + ln((1 + sum(total)) / (1 + sum(holders))) AS weight")
    ).toArrow()
    weights = np.ones(num_features, np.float32)
    weights[idf_table["feature"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _fit_centroids(
    sample: pa.Table, weights: np.ndarray, settings: LanguageSettings
) -> pa.Table:
    """Run spherical k-means on one language's sample, initialized from the first texts in sampling order."""
    count_batches = _count_ngrams(sample.sort_by("draw")["text"], settings)
    vectors = np.vstack(
        [
            _tfidf_vectors(counts[counts.any(axis=1)], weights)
            for counts in count_batches
        ]
    )
    centroids, thresholds = vectors[: settings.centroids], []
    for _ in range(max(1, settings.iterations) if len(vectors) else 0):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        cluster_masks = nearest == np.unique(nearest)[:, None]
        centroids = _l2_normalize(cluster_masks.astype(np.float32) @ vectors)
        thresholds = [
            np.quantile(scores[mask], settings.outlier_share)
            for scores, mask in zip(centroids @ vectors.T, cluster_masks)
        ]
    return pa.table(
        {
            "label": sample["label"][: len(centroids)],
            "floor": settings.slack * np.array(thresholds, np.float32),
            "vector": to_list_array(
                centroids.ravel(), np.arange(len(centroids) + 1) * len(weights)
            ),
        }
    )
