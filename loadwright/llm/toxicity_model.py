"""A text classifier that scores sliding windows of words and returns the maximum score.

Each input to the recurrent network concatenates two vectors: the word's embedding, if it occurs in several
training texts, and the sum of its character n-gram embeddings, which generalises to unseen spellings. Labels
apply to whole texts, so each training step scores all windows and backpropagates through each text's top window.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from loadwright.llm.gru import PADDING, Adam, GruNetwork, sigmoid
from loadwright.llm.words import LOW_BYTE_MASKS, Words, sliding_uint64

# Maximum number of windows per forward pass, regardless of text length.
_WINDOW_BATCH_SIZE = 2048

# A word's association with the label is treated as noise up to this log-likelihood ratio.
_SIGNIFICANCE_THRESHOLD = 7


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    For each of the two classes, the training sample has up to ``sample_rows`` texts and stops at ``sample_bytes``.
    N-gram lengths are measured in UTF-8 bytes.
    """

    window: int = 32
    stride: int = 24
    units: int = 8
    vector_size: int = 8
    gram_lengths: tuple[int, ...] = (4, 6)
    sample_rows: int = 20_000
    sample_bytes: int = 6 << 20
    texts_per_step: int = 32
    epochs: int = 4
    max_steps: int = 300
    network_rate: float = 0.01
    vector_rate: float = 0.1
    shrinkage: float = 0.001
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or not all(
            0 < length <= 8 for length in self.gram_lengths
        ):
            raise ValueError(
                "the stride must leave no gap between windows, and n-grams have 1 to 8 bytes"
            )


class Embedding(NamedTuple):
    """An embedding table with one vector per 64-bit key and a trailing zero vector for out-of-vocabulary keys."""

    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def blank(cls, keys: np.ndarray, size: int) -> Self:
        """Create a zero-initialised embedding for the distinct ``keys``."""
        unique_keys = pc.unique(keys).to_numpy()
        return cls(unique_keys, np.zeros((len(unique_keys) + 1, size), np.float32))

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Look up the row index of each key."""
        return (
            pc.index_in(keys, pa.array(self.keys)).fill_null(len(self.keys)).to_numpy()
        )

    def add(self, rows: np.ndarray, updates: np.ndarray) -> None:
        """Add ``updates`` to the vectors at ``rows``, accumulating over duplicate indices."""
        np.add.at(self.vectors, rows, updates)
        self.vectors[-1] = 0

    def shrink(self, amount: float) -> None:
        """Soft-threshold each vector's norm, so that spurious label associations decay to zero."""
        norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        nonzero = np.flatnonzero(norms)
        self.vectors[nonzero] *= np.maximum(1 - amount / norms[nonzero], 0)[:, None]

    def pruned(self) -> Self:
        """Return a copy without the keys whose vector is zero."""
        is_nonzero = self.vectors[:-1].any(axis=1)
        return Embedding(
            self.keys[is_nonzero], self.vectors[np.append(is_nonzero, True)]
        )


class _TokenizedTexts(NamedTuple):
    """Texts encoded as windows of word IDs, with the hash and n-gram keys of each distinct word."""

    windows: np.ndarray
    window_offsets: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: ToxicitySettings) -> Self:
        words = Words.normalised(texts)
        encoded = pa.array(words.hashes).dictionary_encode()
        word_ids = np.append(encoded.indices.to_numpy(), np.int32(PADDING))
        unique_word_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_word_indices[word_ids[:-1]] = np.arange(len(words))

        max_starts = np.maximum(words.counts - settings.window, 0)
        window_counts = -(-max_starts // settings.stride) + (words.counts > 0)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        # Align each text's last window to end at its last word.
        window_starts = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts)
            * settings.stride,
            max_starts[text_indices],
        )
        positions = (words.offsets[text_indices] + window_starts)[:, None] + np.arange(
            settings.window
        )
        positions[positions >= words.offsets[text_indices + 1, None]] = len(words)
        return cls(
            word_ids[positions],
            lengths_to_offsets(window_counts),
            encoded.dictionary.to_numpy(),
            *_encode_ngrams(words, unique_word_indices, settings),
        )

    def counts_by_label(self, labels: np.ndarray) -> np.ndarray:
        """Return each word's document frequency in each of the two classes."""
        counts = np.zeros((2, len(self.words) + 1), np.float32)
        for label, windows in zip(
            labels, np.split(self.windows, self.window_offsets[1:-1])
        ):
            counts[int(label), windows] += 1
        return counts[:, :-1]

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of the given words and the n-gram count per word."""
        counts = self.gram_offsets[word_ids + 1] - self.gram_offsets[word_ids]
        return self.grams[concat_ranges(self.gram_offsets[word_ids], counts)], counts


def _encode_ngrams(
    words: Words, word_indices: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return uint64-encoded n-grams and their offsets for the selected words, each padded with a space on both sides."""
    lengths = words.stops[word_indices] - words.starts[word_indices]
    offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(offsets[-1], 0x20, np.uint8)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = words.data[
        concat_ranges(words.starts[word_indices], lengths)
    ]
    packed = sliding_uint64(padded)
    counts = np.maximum(lengths + 3 - np.array(settings.gram_lengths)[:, None], 1)
    ngram_offsets = lengths_to_offsets(counts.sum(axis=0))
    ngrams = np.empty(ngram_offsets[-1], np.uint64)
    for length, count, starts in zip(
        settings.gram_lengths,
        counts,
        ngram_offsets[:-1] + counts.cumsum(axis=0) - counts,
    ):
        masks = LOW_BYTE_MASKS[np.minimum(length, lengths + 2)]
        ngrams[concat_ranges(starts, count)] = packed[
            concat_ranges(offsets[:-1], count)
        ] & masks.repeat(count)
    return ngrams, ngram_offsets


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier."""

    settings: ToxicitySettings
    words: Embedding
    grams: Embedding
    network: GruNetwork

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        toxic_prior: float,
        settings: ToxicitySettings,
    ) -> Self:
        """Train on texts with boolean labels. If either class has no words, the model always predicts non-toxic.

        Training batches are class-balanced, so the bias is then corrected for the corpus's ``toxic_prior``.
        """
        rng = np.random.default_rng(settings.seed)
        tokenized = _TokenizedTexts.of(texts, settings)
        doc_freqs = tokenized.counts_by_label(labels)
        vocab_ids = np.flatnonzero(doc_freqs.sum(axis=0) > 1)
        model = cls(
            settings,
            Embedding.blank(tokenized.words[vocab_ids], settings.vector_size),
            Embedding.blank(tokenized.grams_of(vocab_ids)[0], settings.vector_size),
            GruNetwork.initial(2 * settings.vector_size, settings.units, rng),
        )
        # Start with a negative bias so that the default prediction is non-toxic.
        model.network.bias[:] = -2
        class_indices = [
            np.flatnonzero((labels == label) & (np.diff(tokenized.window_offsets) > 0))
            for label in (False, True)
        ]
        if all(map(len, class_indices)):
            tokenized = model._looked_up(tokenized)
            model._start_from_counts(tokenized, doc_freqs)
            model._train(tokenized, class_indices, rng)
            model.network.bias[:] += np.log(toxic_prior / (1 - toxic_prior))
        return replace(model, words=model.words.pruned(), grams=model.grams.pruned())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows, or 0 if it has no words."""
        tokenized = self._looked_up(_TokenizedTexts.of(texts, self.settings))
        max_logits = np.full(len(texts), -np.inf, np.float32)
        np.maximum.at(
            max_logits,
            offsets_to_parent_indices(tokenized.window_offsets),
            self._logits(tokenized, tokenized.windows),
        )
        return sigmoid(max_logits.astype(np.float64))

    def _looked_up(self, texts: _TokenizedTexts) -> _TokenizedTexts:
        """Replace word and n-gram keys with embedding row indices, which the methods below expect."""
        return texts._replace(
            words=self.words.rows(texts.words), grams=self.grams.rows(texts.grams)
        )

    def _inputs(
        self, texts: _TokenizedTexts, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input vectors of the distinct words in ``windows``, and the windows as time-major indices into them."""
        present = np.zeros(len(texts.words) + 1, bool)
        present[windows] = True
        word_ids = np.flatnonzero(present[:-1])
        local_ids = np.full(len(present), PADDING, np.int32)
        local_ids[word_ids] = np.arange(len(word_ids))
        ngrams, counts = texts.grams_of(word_ids)
        subword_vectors = np.add.reduceat(
            self.grams.vectors.take(ngrams, axis=0), lengths_to_offsets(counts)[:-1]
        )
        subword_vectors /= np.sqrt(counts, dtype=np.float32)[:, None]
        return (
            np.hstack(
                [
                    self.words.vectors.take(texts.words[word_ids], axis=0),
                    subword_vectors,
                ]
            ),
            local_ids[windows.T],
        )

    def _logits(self, texts: _TokenizedTexts, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = self.network.logits(*self._inputs(texts, windows[batch]))
        return logits

    def _start_from_counts(self, texts: _TokenizedTexts, doc_freqs: np.ndarray) -> None:
        """Initialise the embeddings of strongly toxic words and n-grams in the direction that increases the score.

        Gradients flow only through a text's highest-scoring window. Without this warm start that window is random,
        and training can converge before it has seen the predictive words of an underrepresented language.
        """
        zero_input = np.zeros((1, 2 * self.settings.vector_size), np.float32)
        directions = -self.network.gradients(
            zero_input, np.zeros((1, 1), np.int32), np.ones(1, np.float32)
        )[1].reshape(2, -1)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        ngram_freqs = doc_freqs.repeat(np.diff(texts.gram_offsets), axis=1)
        feature_groups = (self.words, texts.words, doc_freqs), (
            self.grams,
            texts.grams,
            ngram_freqs,
        )
        for (embedding, rows, class_freqs), direction in zip(
            feature_groups, directions
        ):
            association = _label_association_score(
                *(
                    np.bincount(rows, counts, len(embedding.vectors))
                    for counts in class_freqs
                )
            )
            embedding.vectors[:-1] = np.outer(association[:-1], direction)

    def _train(
        self,
        texts: _TokenizedTexts,
        class_indices: list[np.ndarray],
        rng: np.random.Generator,
    ) -> None:
        settings = self.settings
        optimizer = Adam(self.network)
        texts_per_class = settings.texts_per_step // 2
        num_steps = min(
            settings.max_steps,
            50
            + settings.epochs * sum(map(len, class_indices)) // settings.texts_per_step,
        )
        labels = np.repeat(np.float32([0, 1]), texts_per_class)
        # Hard example mining: weight texts by their last error, since most soon become too easy to be informative.
        weights = np.ones(len(texts.window_offsets) - 1)
        for step in range(num_steps):
            batch = np.hstack(
                [
                    rng.choice(
                        indices,
                        texts_per_class,
                        p=weights[indices] / weights[indices].sum(),
                    )
                    for indices in class_indices
                ]
            )
            counts = texts.window_offsets[batch + 1] - texts.window_offsets[batch]
            windows = texts.windows[concat_ranges(texts.window_offsets[batch], counts)]
            offsets = lengths_to_offsets(counts)
            logits = self._logits(texts, windows)
            top_indices = np.lexsort((logits, offsets_to_parent_indices(offsets)))[
                offsets[1:] - 1
            ]
            weights[batch] = np.abs(sigmoid(logits[top_indices]) - labels) + 0.05

            lr_scale = min(1, 2 * (1 - step / num_steps))
            d_network, d_inputs = self.network.gradients(
                *self._inputs(texts, windows[top_indices]), labels
            )
            optimizer.step(d_network, lr_scale * settings.network_rate)
            self._move_inputs(
                texts,
                windows[top_indices].T,
                -lr_scale * settings.vector_rate * d_inputs,
            )
            for embedding in (self.words, self.grams) if step % 10 == 9 else ():
                embedding.shrink(10 * lr_scale * settings.shrinkage)

    def _move_inputs(
        self, texts: _TokenizedTexts, word_ids: np.ndarray, updates: np.ndarray
    ) -> None:
        word_updates, subword_updates = np.hsplit(updates[word_ids != PADDING], 2)
        word_ids = word_ids[word_ids != PADDING]
        ngrams, counts = texts.grams_of(word_ids)
        self.words.add(texts.words[word_ids], word_updates)
        self.grams.add(
            ngrams,
            np.repeat(
                subword_updates / np.sqrt(counts, dtype=np.float32)[:, None],
                counts,
                axis=0,
            ),
        )


def _label_association_score(
    neg_counts: np.ndarray, pos_counts: np.ndarray
) -> np.ndarray:
    """Score association with the positive class from 0 to 1, combining likelihood-ratio significance and log odds."""
    pos_rate = pos_counts.sum() / (pos_counts.sum() + neg_counts.sum())
    totals = np.maximum(pos_counts + neg_counts, 1)
    class_stats = ((pos_counts, pos_rate), (neg_counts, 1 - pos_rate))
    significance = sum(
        count * np.log(np.maximum(count, 1) / (totals * expected_rate))
        for count, expected_rate in class_stats
    )
    log_odds = np.log((pos_counts / pos_rate + 1) / (neg_counts / (1 - pos_rate) + 1))
    return (
        np.clip(significance / _SIGNIFICANCE_THRESHOLD - 1, 0, 1)
        * np.clip(log_odds - 2, 0, 1)
    ).astype(np.float32)
