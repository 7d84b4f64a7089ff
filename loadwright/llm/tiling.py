"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from typing import NamedTuple

import numpy as np

from loadwright.llm.arrays import concat_ranges, rolling_hashes, sliding_extreme

_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A match of ``length`` tokens starting at offsets ``in_pattern`` and ``in_text``."""

    in_pattern: int
    in_text: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none reaches ``min_match_length``.

    Tokens are unsigned 64-bit hashes. Ties are broken by earliest position in the pattern, then in the text.
    Each pass uses hashing to find all matches of at least the search length, which is halved for the next pass.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(min_match_length, _INITIAL_SEARCH_LENGTH)
    while True:
        heap = _find_maximal_matches(
            pattern, pattern_unmarked, text, text_unmarked, search_length
        )
        heapq.heapify(heap)
        while heap:
            neg_length, pattern_start, text_start = heapq.heappop(heap)
            pattern_span = slice(pattern_start, pattern_start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            is_match = (
                pattern_unmarked[pattern_span]
                & text_unmarked[text_span]
                & (pattern[pattern_span] == text[text_span])
            )
            if is_match.all():
                pattern_unmarked[pattern_span] = text_unmarked[text_span] = False
                tiles.append(Tile(pattern_start, text_start, -neg_length))
                if (
                    min(
                        np.count_nonzero(pattern_unmarked),
                        np.count_nonzero(text_unmarked),
                    )
                    < min_match_length
                ):
                    return tiles
                continue
            # This match overlaps a longer tile. Requeue its remaining segments.
            for start, stop in (
                np.flatnonzero(np.diff(is_match, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if stop - start >= search_length:
                    heapq.heappush(
                        heap, (start - stop, pattern_start + start, text_start + start)
                    )
        if search_length == min_match_length:
            return tiles
        search_length = max(min_match_length, search_length // 2)


def _find_maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> list[tuple[int, int, int]]:
    """Return (-length, pattern start, text start) for each run of unmarked windows with matching hashes."""
    pattern_positions, text_positions = (
        np.flatnonzero(sliding_extreme(np.minimum, mask, search_length))
        for mask in (pattern_unmarked, text_unmarked)
    )
    hashes = np.append(
        rolling_hashes(pattern, search_length)[pattern_positions],
        rolling_hashes(text, search_length)[text_positions],
    )
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    if len(unique_hashes) == len(hashes):
        return []
    # Unhashed positions, and one past each end, get sentinels that never match: 0 in the pattern and 1 in the text.
    pattern_codes = np.zeros(len(pattern) + 1, np.int64)
    text_codes = np.ones(len(text) + 1, np.int64)
    pattern_codes[pattern_positions], text_codes[text_positions] = np.split(
        codes + 2, [len(pattern_positions)]
    )
    (pattern_starts, text_starts), (last_window_starts, _) = (
        _find_run_boundaries(
            pattern_codes, pattern_positions, text_codes, text_positions, step
        )
        for step in (-1, 1)
    )
    return list(
        zip(
            (pattern_starts - last_window_starts - search_length).tolist(),
            pattern_starts.tolist(),
            text_starts.tolist(),
        )
    )


def _find_run_boundaries(
    pattern_codes: np.ndarray,
    pattern_positions: np.ndarray,
    text_codes: np.ndarray,
    text_positions: np.ndarray,
    step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return position pairs whose codes match but differ at offset ``step``, sorted along each diagonal.

    Pairs inside a run are never materialized. For two texts repeating one phrase, that would be nearly a cross join.
    """
    base = max(pattern_codes.max(), text_codes.max()) + 1
    keys = text_codes[text_positions] * base + text_codes[text_positions + step]
    key_order = np.argsort(keys)
    prefix = pattern_codes[pattern_positions] * base
    neighbour = pattern_codes[pattern_positions + step]
    bounds = keys[key_order].searchsorted(
        [prefix, prefix + neighbour, prefix + neighbour + 1, prefix + base]
    )
    range_starts = bounds[::2].ravel()
    counts = (bounds[1::2] - bounds[::2]).ravel()
    pattern_boundaries = np.tile(pattern_positions, 2).repeat(counts)
    text_boundaries = text_positions[key_order[concat_ranges(range_starts, counts)]]
    diagonal_order = np.lexsort(
        (pattern_boundaries, text_boundaries - pattern_boundaries)
    )
    return pattern_boundaries[diagonal_order], text_boundaries[diagonal_order]
