"""Tokenize and hash a batch of texts without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    segment_sums,
    to_binary_array,
)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset of ``data`` as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as offsets into a byte buffer. Word ``w`` is ``data[starts[w]:stops[w]]``.

    Text ``t`` is ``data[text_offsets[t]:text_offsets[t + 1]]`` and contains the words from ``offsets[t]``
    to ``offsets[t + 1]``. Null texts are treated as empty.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts on ASCII whitespace, preserving case and punctuation."""
        data, text_offsets = from_binary_array(texts)
        return cls._of(
            data,
            text_offsets,
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
            text_offsets,
        )

    @classmethod
    def normalised(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts into lowercase words without punctuation. Each Chinese or Japanese character starts a new word."""
        data, text_offsets = from_binary_array(pc.utf8_lower(texts))
        word_mask = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
        lead_positions = np.flatnonzero(
            (data == 0xC2) | ((data >= 0xE2) & (data <= 0xE9))
        )
        lead_bytes = data[lead_positions]
        second_bytes = data[lead_positions + 1]
        # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation and E3 80 for CJK punctuation.
        for is_punctuation, num_bytes in (
            (lead_bytes == 0xC2, 2),
            ((lead_bytes >> 1 == 0xE2 >> 1) & (second_bytes == 0x80), 3),
        ):
            word_mask[lead_positions[is_punctuation, None] + np.arange(num_bytes)] = (
                False
            )
        return cls._of(
            data,
            text_offsets,
            word_mask,
            np.concatenate([text_offsets, lead_positions[lead_bytes >= 0xE3]]),
        )

    @classmethod
    def _of(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        boundaries: np.ndarray,
    ) -> Self:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[boundaries] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, stops, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        packed = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(
            packed[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(
            np.ones_like(extra_chunk_counts), extra_chunk_counts
        )
        chunks = (
            packed[self.starts[word_indices] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(chunks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(extra_chunk_counts),
        )
        return mix64(hashes)

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram of ``width`` words. N-grams never span texts."""
        first_indices = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return rolling_hashes(self.hashes, width)[first_indices], first_indices

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def passages(self, first_indices: np.ndarray, width: int = 1) -> pa.Array:
        """Return the bytes of the ``width`` words starting at each of ``first_indices``, including separators."""
        starts = self.starts[first_indices]
        lengths = self.stops[first_indices + width - 1] - starts
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of every word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]).ravel(), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, 2 * len(self), 2)
        )

    def character_spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to start and stop character offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self.text_offsets[self.text_of(first_indices)],
                self.starts[first_indices],
                self.stops[last_indices],
            ]
        )
        text_starts, starts, stops = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
        ).astype(np.int32)
        return starts - text_starts, stops - text_starts
