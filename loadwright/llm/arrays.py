"""Array helpers for the work inside a task. Ragged data is a flat array of values with an array of offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

_CACHE_BLOCK_SIZE = 1 << 14


def iter_cache_slices(size: int) -> Iterator[slice]:
    """Slices that cover ``size`` values, each so short that several passes over it stay in the processor's cache."""
    return (
        slice(start, min(start + _CACHE_BLOCK_SIZE, size))
        for start in range(0, size, _CACHE_BLOCK_SIZE)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the items with these lengths begins, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each item of a ragged array of integers or booleans."""
    running = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all ``keys`` stay the same."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def coverage_mask(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` places lie in a stretch of ``length`` that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + length, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2**64, of every ``width`` consecutive values. Widths double with each pass."""
    if len(values) < width:
        return values[:0]
    hashes, reached = values, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-reached] * np.uint64(pow(GOLDEN_RATIO_64, reached, 2**64))
            + hashes[reached:]
        )
        reached *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[reached:]
            reached += 1
    return mix64(hashes)


def sliding_extreme(
    extreme: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``width`` consecutive values."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = extreme(values[:-step], values[step:])
        reached += step
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow column of lists of numbers. A null list is empty."""
    lists = to_contiguous_array(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as an Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array of numbers as an Arrow column with the bytes of each item."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow column of text or binary values. A null value is empty."""
    column = to_contiguous_array(column).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """An Arrow column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
