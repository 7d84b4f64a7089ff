"""Simple-8b encoding (Anh and Moffat, 2010): pack as many equal-width integers as fit into each 64-bit word.

The top four bits of a word select the layout of the other 60, with the first value in the lowest bits. An
all-ones word is an escape marker for one negative or oversized value, stored in order in a separate array.
Values are encoded in blocks, and no word crosses a block boundary. Block offsets let the reader seek to
any block and let the writer vectorize across all blocks.
"""

from typing import NamedTuple

import numpy as np

from loadwright.llm.arrays import iter_cache_slices, lengths_to_offsets, sliding_extreme

BLOCK_VALUES = 960

# Value count and bit width, indexed by selector.
_VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS_PER_VALUE = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_ESCAPE_VALUE = (1 << 60) - 1
_ESCAPE_WORD = (1 << 64) - 1


class PackedValues(NamedTuple):
    """Encoded values. Block ``b`` starts at ``words[word_offsets[b]]`` and ``escapes[escape_offsets[b]]``."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def pack(values: np.ndarray) -> PackedValues:
    """Encode arbitrary 64-bit integers, greedily packing as many values as possible into each word."""
    values = np.ascontiguousarray(values, np.int64)
    clamped = np.minimum(values.view(np.uint64), _ESCAPE_VALUE)
    best_selectors = _best_selectors(clamped)
    block_starts = np.arange(0, len(values), BLOCK_VALUES)
    is_word_start = np.zeros(len(values), bool)
    positions = block_starts
    while len(positions):
        is_word_start[positions] = True
        positions = positions + _VALUES_PER_WORD[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(values))
        ]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        starts = word_starts[indices]
        packed_words = words[indices]
        for slot, shift in _layout(selector):
            packed_words |= clamped[slot:].take(starts) << shift
        words[indices] = packed_words
    escape_positions = word_starts[words == _ESCAPE_WORD]
    block_offsets = np.append(block_starts, len(values))
    return PackedValues(
        words,
        values[escape_positions],
        word_starts.searchsorted(block_offsets),
        escape_positions.searchsorted(block_offsets),
    )


def unpack(packed: PackedValues, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
    block_count = len(packed.word_offsets) - 1
    stop = block_count * BLOCK_VALUES if stop is None else stop
    start_block = min(start // BLOCK_VALUES, block_count)
    stop_block = min(-(-stop // BLOCK_VALUES), block_count)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(_VALUES_PER_WORD[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        starts = offsets[indices]
        packed_words = words[indices]
        mask = (1 << int(_BITS_PER_VALUE[selector])) - 1
        for slot, shift in _layout(selector):
            values[slot:][starts] = (packed_words >> shift) & mask
    values = values.view(np.int64)
    escapes = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    values[offsets[:-1][words == _ESCAPE_WORD]] = escapes
    return values[
        start - start_block * BLOCK_VALUES : stop - start_block * BLOCK_VALUES
    ]


def _layout(selector: int) -> list[tuple[int, int]]:
    """Return the slot index and bit shift of each value in a word. Zero-run selectors store no values."""
    bits = int(_BITS_PER_VALUE[selector])
    return [
        (slot, slot * bits) for slot in range(_VALUES_PER_WORD[selector] if bits else 0)
    ]


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    bit_widths = np.empty(len(values), np.uint8)
    for chunk in iter_cache_slices(len(values)):
        # Float rounding can only overestimate widths above 53 bits, and those values need a full word anyway.
        bit_widths[chunk] = np.frexp(values[chunk].view(np.int64).astype(np.float64))[1]
    remaining_in_block = np.resize(
        np.minimum(np.arange(BLOCK_VALUES, 0, -1), 255).astype(np.uint8), len(values)
    )
    selectors = np.full(len(values), len(_VALUES_PER_WORD) - 1, np.uint8)
    # If a selector fits, all higher ones do too, so decrementing once per fit gives the best selector.
    for count, bits in zip(
        _VALUES_PER_WORD[-2::-1].tolist(), _BITS_PER_VALUE[-2::-1].tolist()
    ):
        max_widths = sliding_extreme(np.maximum, bit_widths, count)
        fits = (max_widths <= bits) & (remaining_in_block[: len(max_widths)] >= count)
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
