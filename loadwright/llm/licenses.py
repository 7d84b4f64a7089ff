"""Fuzzy matching of license texts and notices in documents.

Templates and documents are both fingerprinted by winnowing (Schleimer et al., 2003). Document fingerprints are
looked up in an inverted index of template fingerprints. Where enough hits for one template cluster near a
diagonal, that region is compared with the template using banded local alignment.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loadwright.functions.columns import column
from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_extreme,
    to_list_array,
    to_struct_array,
)
from loadwright.llm.execution import configure_session
from loadwright.llm.license_templates import TEMPLATES
from loadwright.llm.words import Words, sliding_uint64

# Limits the size of the broadcast index. All SPDX license texts combined are less than half this length.
MAX_TEMPLATE_CHARACTERS = 16 << 20

# One alphanumeric 8-gram is selected per window, so any matching run of 11 characters shares a fingerprint.
_WINNOWING_WINDOW = 4

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
_GAIN, _COST = 2, 1

_FILTER_BITS = 20


class _Match(NamedTuple):
    score: int
    coverage: float
    template: int
    first: int
    last: int


class LicenseIndex:
    """Inverted index of license template fingerprints.

    A match must cover ``min_coverage`` of a template's words, whose positions may shift by up to ``band`` words.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_coverage: float = 0.75,
        band: int = 12,
    ):
        template_texts = [text for _, text in templates]
        if sum(map(len, template_texts)) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError("the templates are too large to send to every executor")
        self._names = pa.array([name for name, _ in templates], pa.string())
        self._min_coverage = min_coverage
        self._band = band
        self._words = []
        self._required = []
        postings = [np.empty((3, 0), np.int64)]
        for template_id, text in enumerate(template_texts):
            words = Words.normalised(pa.array(re.split("[{}]", text)))
            fingerprints, positions = _winnow(words)
            if not len(fingerprints):
                raise ValueError(
                    f"the template {text!r} is too short to have a fingerprint"
                )
            self._words.append(words.hashes)
            self._required.append(words.text_of(np.arange(len(words))) % 2 == 1)
            postings.append(
                [
                    fingerprints,
                    np.full(len(positions), template_id),
                    _word_indices_at(words, positions),
                ]
            )
        postings = np.hstack(postings)
        self._fingerprints, self._templates, self._places = postings[
            :, np.argsort(postings[0], kind="stable")
        ]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._fingerprints % len(self._filter)] = True
        # Changing a word also invalidates fingerprints that overlap it from adjacent words.
        self._needed = np.ceil(np.bincount(self._templates) * min_coverage**4)

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """See ``scan_licenses``."""
        words = Words.normalised(texts)
        is_matched = np.zeros(len(words), bool)
        matches = []
        for match in sorted(
            self._matches(words),
            key=lambda match: (-match.score, -match.coverage, match.template),
        ):
            if not is_matched[match.first : match.last + 1].any():
                is_matched[match.first : match.last + 1] = True
                matches.append(match)
        matches.sort(key=lambda match: match.first)
        template_ids, first_indices, last_indices = (
            np.array([match[2:] for match in matches], np.int64).reshape(-1, 3).T
        )
        starts, stops = words.character_spans(first_indices, last_indices)
        coverages = np.array([match.coverage for match in matches], np.float64)
        results = to_struct_array(
            license=self._names.take(template_ids),
            coverage=coverages,
            start=starts,
            stop=stops,
        )
        return to_list_array(results, first_indices.searchsorted(words.offsets))

    def _matches(self, words: Words) -> Iterator[_Match]:
        fingerprints, positions = _winnow(words)
        candidates = np.flatnonzero(
            self._filter[fingerprints & (len(self._filter) - 1)]
        )
        low, high = (
            self._fingerprints.searchsorted(fingerprints[candidates], side)
            for side in ("left", "right")
        )
        postings = concat_ranges(low, high - low)
        hit_words = np.repeat(
            _word_indices_at(words, positions[candidates]), high - low
        )
        text_ids = words.text_of(hit_words)
        template_ids = self._templates[postings]
        diagonals = hit_words - self._places[postings]
        order = np.lexsort((diagonals, template_ids, text_ids))
        # Cluster hits by text and template, splitting where the gap between diagonals exceeds the band.
        diagonal_groups = np.cumsum(np.diff(diagonals[order], prepend=0) > self._band)
        clusters = run_offsets(text_ids[order], template_ids[order], diagonal_groups)
        for cluster in np.flatnonzero(
            np.diff(clusters) >= self._needed[template_ids[order[clusters[:-1]]]]
        ):
            hits = order[clusters[cluster] : clusters[cluster + 1]]
            text_id = text_ids[hits[0]]
            template_id = template_ids[hits[0]]
            start = max(words.offsets[text_id], diagonals[hits[0]] - self._band)
            end = min(
                words.offsets[text_id + 1],
                diagonals[hits[-1]] + len(self._words[template_id]) + self._band,
            )
            region = words.hashes[start:end].copy()
            for match in self._align_cluster(
                template_id, region, diagonals[hits] - start, hit_words[hits] - start
            ):
                yield match._replace(first=match.first + start, last=match.last + start)

    def _align_cluster(
        self,
        template_id: int,
        region: np.ndarray,
        diagonals: np.ndarray,
        hit_words: np.ndarray,
    ) -> Iterator[_Match]:
        """Align around diagonals by descending hit count, zeroing aligned spans so that they match only once."""
        template_words = self._words[template_id]
        band = self._band
        unique_diagonals, hit_counts = np.unique(diagonals, return_counts=True)
        for diagonal in unique_diagonals[np.argsort(-hit_counts, kind="stable")]:
            band_hits = hit_words[
                slice(*diagonals.searchsorted([diagonal - band, diagonal + band + 1]))
            ]
            while np.count_nonzero(region[band_hits]) >= self._needed[template_id]:
                score, pairs = banded_smith_waterman(
                    template_words, region, diagonal, band
                )
                if len(pairs) < max(1, self._min_coverage * len(template_words)):
                    break
                first, last = pairs[0][1], pairs[-1][1]
                region[first : last + 1] = 0
                if not np.delete(
                    self._required[template_id], [position for position, _ in pairs]
                ).any():
                    yield _Match(
                        score,
                        len(pairs) / len(template_words),
                        template_id,
                        first,
                        last,
                    )


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, text: str = "text", output: str = "licenses"
) -> DataFrame:
    """Add an ``output`` array of the licenses found in ``text``, in order, with their coverage and character spans.

    Matching ignores case, punctuation and line breaks. Coverage is the fraction of template words matched.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then earliest template.
    Null or empty texts produce an empty array, and long texts are not truncated. Duplicate rows are
    preserved, and an existing ``output`` column is replaced. No shuffle is required.
    """
    configure_session(docs.sparkSession)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return_type = (
        "array<struct<license: string, coverage: double, start: int, stop: int>>"
    )
    scan_udf = arrow_udf(lambda texts: broadcast_index.value.scan(texts), return_type)
    return docs.withColumn(output, scan_udf(column(text).cast("string")))


def banded_smith_waterman(
    query: np.ndarray, target: np.ndarray, diagonal: int, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Run Smith-Waterman, aligning ``query[i]`` to ``target[j]`` only if ``j - i`` is within ``band`` of ``diagonal``.

    Return the best local alignment score and the index pairs ``(i, j)`` of matching values in its traceback.
    """
    width = 2 * band + 1
    positions = np.arange(len(query))[:, None] + np.arange(
        diagonal - band, diagonal + band + 1
    )
    is_match = (
        (target.take(positions, mode="clip") == query[:, None])
        & (positions >= 0)
        & (positions < len(target))
    )
    match_scores = np.where(is_match, _GAIN, -_COST)
    gap_penalties = _COST * np.arange(width)
    scores = np.zeros((len(query) + 1, width + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        partial_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] - _COST), 0
        )
        row[:-1] = np.maximum.accumulate(partial_scores + gap_penalties) - gap_penalties

    row, col = divmod(int(scores.argmax()), width + 1)
    pairs = []
    while score := scores[row, col]:
        if score == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                pairs.append((row, int(positions[row, col])))
        elif score == scores[row - 1, col + 1] - _COST:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return int(scores.max()), pairs[::-1]


def _winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of the words' concatenated letters and digits, and their offsets in that sequence."""
    boundaries = np.column_stack([words.starts, words.stops]).ravel()
    in_word = np.repeat(
        np.arange(len(boundaries)) % 2 == 1, np.diff(boundaries, prepend=0)
    )
    hashes = sliding_uint64(words.data[: len(in_word)][in_word])[:-8] * np.uint64(
        GOLDEN_RATIO_64
    )
    hashes_with_positions = (hashes >> 32 << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minima = sliding_extreme(np.minimum, hashes_with_positions, _WINNOWING_WINDOW)
    minima = minima[run_offsets(minima)[:-1]]
    return (minima >> 32).astype(np.int64), (minima & 0xFFFFFFFF).astype(np.int64)


def _word_indices_at(words: Words, positions: np.ndarray) -> np.ndarray:
    return (
        lengths_to_offsets(words.stops - words.starts).searchsorted(positions, "right")
        - 1
    )
