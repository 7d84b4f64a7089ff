"""Exact substring deduplication across a corpus, using sharded Aho-Corasick automata.

1. Count the fingerprints of all sliding word windows in the corpus. The blocks that contain a
   duplicate window form a ring.
2. Each block covers its duplicate spans with window-sized phrases and requests the text of each from
   the next block in the ring. Only fingerprints and words are shuffled, not positions.
3. Each block compiles the phrases it received into automata and scans all its documents with them.
   A match confirms, word for word, that the same window occurs elsewhere.

A hash match alone therefore never removes a word. Each automaton contains only candidates for its own
block, which keeps the work linear in the corpus size. A passage that occurs in every block is sent
once and received once per block.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from loadwright.llm.blocks import BlockTable, lookup_hash_results
from loadwright.llm.execution import keep
from loadwright.llm.words import Words
from loadwright.scratch import Scratch

_REPORT_SCHEMA = "report struct<n_words: long, n_removed: long, spans: array<struct<start: int, stop: int>>>"
_NO_BLOCK = -1

# An automaton uses about 160 bytes of memory per phrase word.
_WORDS_PER_AUTOMATON = 400_000

# Trie edges are searched linearly, so each word is encoded as two characters, the first from a small alphabet.
_FIRST_LETTERS = 64


def remove_repeats(
    docs: DataFrame,
    scratch: Scratch,
    window_size: int = 35,
    text: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window_size`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including those within one document or in duplicate rows. Each word is removed with its trailing
    whitespace; all other characters are preserved. The ``output`` struct contains n_words, n_removed and
    the removed spans as character offsets into the original text. It replaces any column of that name.

    All rows are returned with their other columns unchanged, and no id column is required. Null, empty
    and short texts are unchanged, long texts are not truncated, and empty input gives empty output. The
    result is only readable while ``scratch`` exists.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    blocks = BlockTable.of(docs, text, scratch)
    phrases = _find_repeated_phrases(blocks, window_size, scratch)
    schema = StructType([*blocks.schema, *StructType.fromDDL(_REPORT_SCHEMA)])
    deduped_df = blocks.with_notes(
        phrases,
        lambda _, rows, block_phrases: _remove_repeated_spans(
            rows, block_phrases, window_size
        ),
        schema,
    )
    name_pairs = zip(blocks.schema.names, blocks.names, strict=True)
    input_cols = [
        col(internal).alias(name)
        for internal, name in name_pairs
        if name.lower() != output.lower()
    ]
    return deduped_df.select(*input_cols, col("report").alias(output))


def _find_repeated_phrases(
    blocks: BlockTable, window_size: int, scratch: Scratch
) -> DataFrame:
    """Return each candidate phrase, the block to search for it, and whether it came from that same block."""

    def hash_windows(rows: pa.Table) -> np.ndarray:
        return Words.between_spaces(rows["text"]).grams(window_size)[0]

    def build_requests(
        block_id: int, rows: pa.Table, hash_results: pa.Table
    ) -> pa.Table:
        hashes, starts = Words.between_spaces(rows["text"]).grams(window_size)
        next_blocks = lookup_hash_results(hashes, hash_results, _NO_BLOCK)
        duplicates = np.flatnonzero(next_blocks != _NO_BLOCK)
        selected = duplicates[
            _select_covering_windows(
                run_offsets(starts[duplicates] - np.arange(len(duplicates))),
                window_size,
            )
        ]
        selected = selected[np.unique(hashes[selected], return_index=True)[1]]
        requesters = np.full(len(selected), block_id)
        return pa.table(
            {
                "block": next_blocks[selected],
                "fingerprint": hashes[selected].view(np.int64),
                "asker": requesters,
            }
        )

    def resolve_requests(block_id: int, rows: pa.Table, requests: pa.Table) -> pa.Table:
        words = Words.between_spaces(rows["text"])
        hashes, starts = words.grams(window_size)
        hashes = pa.array(hashes.view(np.int64))
        requested = np.flatnonzero(pc.is_in(hashes, requests["fingerprint"]))
        indices = requested[
            pc.index_in(requests["fingerprint"], hashes.take(requested)).to_numpy()
        ]
        phrases = words.passages(starts[indices], window_size)
        requesters = requests["asker"]
        return pa.table(
            {
                "block": requesters,
                "phrase": phrases,
                "is_own": pc.equal(requesters, block_id),
            }
        )

    with Scratch(scratch.spark, "windows") as window_scratch:
        rings = blocks.recurrences(hash_windows, "next_block", window_scratch)
        requests = blocks.with_notes(
            rings, build_requests, "block long, fingerprint long, asker long"
        )
        return keep(
            scratch,
            blocks.with_notes(
                requests, resolve_requests, "block long, phrase binary, is_own boolean"
            ),
        ).rows


def _select_covering_windows(span_offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask selecting just enough windows to cover all words in each run of consecutive windows."""
    lengths = np.diff(span_offsets)
    mask = concat_ranges(np.zeros_like(lengths), lengths) % window_size == 0
    mask[span_offsets[1:] - 1] = True
    return mask


def _find_occurrences(
    words: Words, phrases: pa.Table, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the starting word indices of phrase matches. A phrase from the same block must match at least twice."""
    word_values = words.spellings()
    shard_size = max(1, _WORDS_PER_AUTOMATON // window_size)
    for shard_start in range(0, phrases.num_rows, shard_size):
        shard = phrases.slice(shard_start, shard_size)
        encoded = Words.between_spaces(shard["phrase"]).spellings().dictionary_encode()
        patterns = _codes_to_string(encoded.indices.to_numpy())
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id in range(shard.num_rows):
            automaton.add_word(
                patterns[
                    2 * window_size * phrase_id : 2 * window_size * (phrase_id + 1)
                ],
                phrase_id,
            )
        automaton.make_automaton()

        stream = _codes_to_string(
            pc.index_in(word_values, encoded.dictionary)
            .fill_null(len(encoded.dictionary))
            .to_numpy()
        )
        match_ends, phrase_ids = np.fromiter(automaton.iter(stream), (np.int64, 2)).T
        last_words = match_ends // 2
        in_same_doc = words.text_of(last_words - window_size + 1) == words.text_of(
            last_words
        )
        min_matches = np.where(shard["is_own"].to_numpy(), 2, 1)
        is_duplicate = (
            np.bincount(phrase_ids[in_same_doc], minlength=shard.num_rows)
            >= min_matches
        )
        yield last_words[in_same_doc & is_duplicate[phrase_ids]] - window_size + 1


def _codes_to_string(codes: np.ndarray) -> str:
    code_points = np.column_stack(
        [1 + codes % _FIRST_LETTERS, 1 + _FIRST_LETTERS + codes // _FIRST_LETTERS]
    )
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _remove_repeated_spans(
    rows: pa.Table, phrases: pa.Table, window_size: int
) -> pa.Table:
    words = Words.between_spaces(rows["text"])
    match_starts = np.concatenate(
        [np.empty(0, np.int64), *_find_occurrences(words, phrases, window_size)]
    )
    removed_words = np.flatnonzero(coverage_mask(len(words), match_starts, window_size))
    span_offsets = run_offsets(
        removed_words - np.arange(len(removed_words)), words.text_of(removed_words)
    )
    first_words = removed_words[span_offsets[:-1]]
    last_words = removed_words[span_offsets[1:] - 1]
    doc_span_offsets = np.searchsorted(first_words, words.offsets)

    next_word_starts = np.append(words.starts, len(words.data))[last_words + 1]
    removed_lengths = (
        np.minimum(next_word_starts, words.text_offsets[words.text_of(last_words) + 1])
        - words.starts[first_words]
    )
    deduped_lengths = np.diff(words.text_offsets) - segment_sums(
        removed_lengths, doc_span_offsets
    )
    deduped_bytes = to_binary_array(
        np.delete(
            words.data, concat_ranges(words.starts[first_words], removed_lengths)
        ),
        lengths_to_offsets(deduped_lengths),
    )
    texts = pc.if_else(rows["text"].is_valid(), deduped_bytes.view(pa.string()), None)

    starts, stops = words.character_spans(first_words, last_words)
    report = to_struct_array(
        n_words=words.counts,
        n_removed=segment_sums(np.diff(span_offsets), doc_span_offsets),
        spans=to_list_array(
            to_struct_array(start=starts, stop=stops), doc_span_offsets
        ),
    )
    return rows.set_column(
        rows.column_names.index("text"), "text", texts
    ).append_column("report", report)
