"""Cache token ids so that each distinct word is tokenized once rather than at every occurrence.

Byte-level tokenizers first split text with ``SPLIT_PATTERN``. A match never extends from a visible
character into whitespace, or from a letter or digit into punctuation. Text can therefore be split at
these boundaries into chunks that can be tokenized independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_cache_slices,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from loadwright.llm.words import LOW_BYTE_MASKS, sliding_uint64

# Pre-tokenization pattern that GPT-2-style tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

# Encodes chunks and returns their token ids as a ragged array.
type ChunkEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_IDS_PER_SLOT = 4


def chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 ``data`` where a chunk may start, including the end offset."""
    previous, current = data[:-1], data[1:]
    is_alphanumeric = (((previous | 0x20) - ord("a")) < 26) | (
        (previous - ord("0")) < 10
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary[1:-1] = ((previous > 0x20) & is_space) | (
        is_alphanumeric & is_punctuation
    )
    non_ascii_indices = np.flatnonzero(is_boundary[1:-1] & (previous >= 0x80))
    is_boundary[
        non_ascii_indices[_IS_UNICODE_SPACE_BYTE[data[non_ascii_indices - 1]]] + 1
    ] = False
    return is_boundary


class ChunkCache:
    """Fixed-size cache of token ids for recent chunks, using about 40 bytes for each of ``2 ** slot_bits`` slots.

    A slot stores the chunk's exact bytes and length in two 64-bit integers, so hash collisions cannot cause
    false hits. Chunks of 16 bytes or more are rare and are only deduplicated within a batch.
    """

    def __init__(self, slot_bits: int = 21):
        self._slot_bits = slot_bits
        # Slot layout: two key integers, then the pool offset of the ids * 256 + the id count.
        self._slots = np.zeros((1 << slot_bits, 3), np.uint64)
        self._pool = np.zeros(_IDS_PER_SLOT << slot_bits, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array, encode_chunks: ChunkEncoder) -> pa.ListArray:
        """Return the token ids of each text. A null text gives an empty list."""
        data, text_offsets = from_binary_array(texts)
        is_boundary = chunk_boundary_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        byte_windows = sliding_uint64(data)
        chunk_starts = chunk_offsets[:-1]
        chunk_stops = chunk_offsets[1:]
        pool_starts, counts = np.empty((2, len(chunk_starts)), np.int64)
        is_miss = np.empty(len(chunk_starts), bool)
        for part in iter_cache_slices(len(chunk_starts)):
            heads, tails = _keys(byte_windows, chunk_starts[part], chunk_stops[part])
            entries = self._slots.take(self._slots_of(heads, tails), axis=0)
            pool_starts[part], counts[part] = entries[:, 2] >> 8, entries[:, 2] & 0xFF
            is_miss[part] = (entries[:, 0] != heads) | (entries[:, 1] != tails)

        misses = np.flatnonzero(is_miss)
        uncached_chunks = (
            to_binary_array(data, chunk_offsets)
            .take(misses)
            .view(pa.string())
            .dictionary_encode()
        )
        new_ids, new_offsets = encode_chunks(uncached_chunks.dictionary)
        dict_indices = uncached_chunks.indices.to_numpy()
        pool_starts[misses], counts[misses] = (
            self._used + new_offsets[dict_indices],
            np.diff(new_offsets)[dict_indices],
        )
        if self._used + len(new_ids) <= len(self._pool):
            pool = self._pool
            pool[self._used : self._used + len(new_ids)] = new_ids
            self._used += len(new_ids)
            cacheable = misses[chunk_stops[misses] - chunk_starts[misses] < 16]
            heads, tails = _keys(
                byte_windows, chunk_starts[cacheable], chunk_stops[cacheable]
            )
            packed_spans = ((pool_starts[cacheable] << 8) | counts[cacheable]).view(
                np.uint64
            )
            self._slots[self._slots_of(heads, tails)] = np.column_stack(
                [heads, tails, packed_spans]
            )
        else:
            # The pool is full: serve this batch from a copy and reset the cache.
            pool, self._used = np.concatenate([self._pool[: self._used], new_ids]), 0
            self._slots[:] = 0

        id_offsets = lengths_to_offsets(counts)
        ids = np.empty(id_offsets[-1], pool.dtype)
        for part in iter_cache_slices(len(chunk_starts)):
            ids[id_offsets[part.start] : id_offsets[part.stop]] = pool.take(
                concat_ranges(pool_starts[part], counts[part])
            )
        return to_list_array(ids, id_offsets[chunk_offsets.searchsorted(text_offsets)])

    def _slots_of(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (
            mix64(heads * np.uint64(GOLDEN_RATIO_64) + tails) >> (64 - self._slot_bits)
        ).view(np.int64)


def _keys(
    byte_windows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's cache key: its first eight bytes, then the next seven with the length (capped at 16) in the high byte."""
    lengths = np.minimum(stops - starts, 16)
    head_lengths = np.minimum(lengths, 8)
    tails = (
        byte_windows[starts + head_lengths]
        & LOW_BYTE_MASKS[np.minimum(lengths - head_lengths, 7)]
    )
    return (
        byte_windows[starts] & LOW_BYTE_MASKS[head_lengths],
        tails | lengths.view(np.uint64) << 56,
    )
