"""Detect documents that contain benchmark test items, even if an item's parts are reordered or separated.

A seed is an n-gram of ``min_match`` words. Only words in a seed shared with the benchmark can be part of
a tile, so a single pass over the corpus filters each document to those words using a fixed-size bitmap. The
resulting excerpts are joined to the items on their seeds, and greedy string tiling runs on each candidate pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from loadwright.functions.columns import column
from loadwright.llm.arrays import (
    coverage_mask,
    from_lists,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
    to_struct_array,
)
from loadwright.llm.execution import keep, configure_session
from loadwright.llm.skew import attach, with_group_aggregates
from loadwright.llm.tiling import greedy_string_tiling
from loadwright.llm.words import Words
from loadwright.scratch import Scratch

_TILES_SCHEMA = "array<struct<item_word: int, n_words: int, start: int, stop: int>>"


@dataclass(frozen=True)
class TilingSettings:
    """Leak thresholds: tiles of at least ``min_match`` words must cover ``min_coverage`` of an item.

    The seed bitmap has ``2 ** filter_bits`` bits. A more saturated bitmap passes more false positives to the
    join but does not affect results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    filter_bits: int = 26

    def __post_init__(self) -> None:
        if (
            self.min_match < 1
            or not 0 < self.min_coverage <= 1
            or not 6 <= self.filter_bits <= 30
        ):
            raise ValueError(
                "min_match must be positive, min_coverage in (0, 1] and filter_bits from 6 to 30"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    settings: TilingSettings = TilingSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (item_id, text).

    The output columns are ``key``, item_id, coverage and tiles. Each tile gives its starting word index in the
    item, its word count and its character span in the document. Matching ignores case and punctuation, and
    ties between equally long matches go to the earliest.

    Texts that are null or shorter than ``min_match`` words never match, and long texts are not truncated.
    Null ids are preserved, and rows with the same id and text are deduplicated. Other columns are ignored. If
    either input is empty, so is the result. The result is readable for as long as ``scratch`` exists.
    """
    leaks_df = _detect_leaks(docs, benchmark, scratch, settings, key, text)
    return leaks_df.select(col("key").alias(key), "item_id", "coverage", "tiles")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    settings: TilingSettings = TilingSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    leaks_df = keep(
        scratch,
        _detect_leaks(docs, benchmark, scratch, settings, key, text)
        .select("key", "mark")
        .distinct(),
    ).rows
    same_text = xxhash64(column(text, "docs")) == col("leaks.mark")
    is_leak = column(key, "docs").eqNullSafe(col("leaks.key")) & same_text
    return docs.alias("docs").join(leaks_df.alias("leaks"), is_leak, "left_anti")


def _detect_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    settings: TilingSettings,
    key: str,
    text: str,
) -> DataFrame:
    configure_session(docs.sparkSession)
    texts_df = docs.select(
        column(key).alias("key"), column(text).cast("string").alias("text")
    )
    with Scratch(scratch.spark, "tiling") as tiling_scratch:
        items_df, _, metrics = keep(
            tiling_scratch,
            _prepare_benchmark_items(benchmark, settings),
            fewest=coalesce(F.min("needed"), lit(1)),
        )
        excerpts_df = keep(
            tiling_scratch,
            _extract_candidate_excerpts(
                texts_df,
                _build_seed_bitmap(items_df, settings),
                metrics["fewest"],
                settings,
            ),
        ).rows

        seeds_df = excerpts_df.select(
            "excerpt", explode(array_distinct("seeds")).alias("seed")
        )
        seed_matches_df = attach(
            seeds_df, _prune_common_seeds(items_df, settings), ["seed"], "excerpt"
        )
        pairs_df = keep(
            tiling_scratch, seed_matches_df.select("excerpt", "item").distinct()
        ).rows
        patterns_df = items_df.select(
            "item", "item_id", "needed", col("words").alias("pattern")
        )
        candidates_df = attach(pairs_df, patterns_df, ["item"], "excerpt").join(
            excerpts_df.drop("seeds"), "excerpt"
        )

        passthrough_ddl = candidates_df.select("key", "mark", "item_id").schema.toDDL()
        schema = f"{passthrough_ddl}, coverage double, tiles {_TILES_SCHEMA}"
        leaks_df = candidates_df.mapInArrow(
            lambda batches: _tile_batches(batches, settings), schema
        )
        return keep(scratch, leaks_df.distinct()).rows


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Compute each item's word hashes, its seeds and the minimum number of words that tiles must cover."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.normalised(batch["text"])
            seeds, seed_starts = words.grams(settings.min_match)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_list_array(words.hashes.view(np.int64), words.offsets),
                    "seeds": to_list_array(
                        seeds.view(np.int64), seed_starts.searchsorted(words.offsets)
                    ),
                }
            )

    texts_df = benchmark.select("item_id", col("text").cast("string")).distinct()
    items_df = texts_df.mapInArrow(
        hash_items,
        f"{texts_df.select('item_id').schema.toDDL()}, words array<long>, seeds array<long>",
    )
    min_covered_words = ceil(
        size("words") * lit(settings.min_coverage).cast("decimal(10, 9)")
    ).cast("int")
    return items_df.where("size(seeds) > 0").withColumns(
        {"needed": min_covered_words, "item": monotonically_increasing_id()}
    )


def _build_seed_bitmap(items_df: DataFrame, settings: TilingSettings) -> np.ndarray:
    bits_df = items_df.select(explode("seeds").alias("seed")).selectExpr(
        f"seed & {(1 << settings.filter_bits) - 1} AS bit"
    )
    cells = bits_df.groupBy(expr("bit DIV 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    cells = cells.toArrow()
    bitmap = np.zeros(1 << (settings.filter_bits - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _prune_common_seeds(items_df: DataFrame, settings: TilingSettings) -> DataFrame:
    """Drop each item's most frequent seeds, as long as those alone cannot reach the coverage threshold.

    Every leak still contains one of the remaining seeds. This prevents boilerplate shared by many items from
    joining all of them to every document that contains it.
    """
    seeds_df = items_df.select(
        "item", "needed", posexplode("seeds").alias("place", "seed")
    )
    seeds_df = with_group_aggregates(seeds_df, "seed", "item", uses=count("*"))
    thresholds_df = (
        seeds_df.withColumn(
            "word", expr(f"explode(sequence(place, place + {settings.min_match - 1}))")
        )
        .groupBy("item", "needed", "word")
        .agg(F.max("uses").alias("uses"))
        .groupBy("item", "needed")
        .agg(expr("sort_array(collect_list(uses), false)[needed - 1] AS most_uses"))
    )
    return (
        seeds_df.join(thresholds_df, "item")
        .where("uses <= most_uses")
        .select("seed", "item")
        .distinct()
    )


def _extract_candidate_excerpts(
    texts_df: DataFrame, bitmap: np.ndarray, min_words: int, settings: TilingSettings
) -> DataFrame:
    """Extract words in seeds that match the bitmap, skipping texts with fewer than ``min_words`` of them. Zeros delimit runs."""
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(bitmap)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.normalised(batch["text"])
            seeds, seed_starts = words.grams(settings.min_match)
            bits = seeds.view(np.int64) & ((1 << settings.filter_bits) - 1)
            hits = np.flatnonzero(
                (broadcast_bitmap.value[bits >> 6] >> (bits & 63)) & 1
            )
            seeds = seeds[hits]
            seed_starts = seed_starts[hits]
            covered_indices = np.flatnonzero(
                coverage_mask(len(words), seed_starts, settings.min_match)
            )
            run_ends = np.flatnonzero(np.diff(covered_indices) > 1) + 1
            padded_indices = np.insert(
                covered_indices, run_ends, covered_indices[run_ends - 1]
            )
            offsets = padded_indices.searchsorted(words.offsets)
            starts, stops = words.character_spans(padded_indices, padded_indices)
            excerpts = {
                "key": batch["key"],
                "mark": batch["mark"],
                "words": to_list_array(
                    np.insert(
                        words.hashes[covered_indices].view(np.int64), run_ends, 0
                    ),
                    offsets,
                ),
                "starts": to_list_array(starts, offsets),
                "stops": to_list_array(stops, offsets),
                "seeds": to_list_array(
                    seeds.view(np.int64), seed_starts.searchsorted(words.offsets)
                ),
            }
            yield pa.record_batch(excerpts).filter(
                np.diff(covered_indices.searchsorted(words.offsets)) >= min_words
            )

    arrays_ddl = (
        "words array<long>, starts array<int>, stops array<int>, seeds array<long>"
    )
    schema = f"{texts_df.select('key').schema.toDDL()}, mark long, {arrays_ddl}"
    excerpts_df = texts_df.withColumn("mark", xxhash64("text")).mapInArrow(
        extract_excerpts, schema
    )
    return excerpts_df.withColumn("excerpt", monotonically_increasing_id())


def _tile_batches(
    batches: Iterator[pa.RecordBatch], settings: TilingSettings
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        (patterns, pattern_offsets), (words, word_offsets) = from_lists(
            batch["pattern"]
        ), from_lists(batch["words"])
        patterns = np.split(patterns.view(np.uint64), pattern_offsets[1:-1])
        texts = np.split(words.view(np.uint64), word_offsets[1:-1])
        tiles_per_pair = [
            sorted(greedy_string_tiling(pattern, text, settings.min_match))
            for pattern, text in zip(patterns, texts)
        ]
        counts = np.array(list(map(len, tiles_per_pair)))
        item_positions, text_positions, lengths = (
            np.array([tile for tiles in tiles_per_pair for tile in tiles], np.int32)
            .reshape(-1, 3)
            .T
        )
        tile_starts = np.repeat(word_offsets[:-1], counts) + text_positions
        starts = from_lists(batch["starts"])[0][tile_starts]
        stops = from_lists(batch["stops"])[0][tile_starts + lengths - 1]
        tiles = to_struct_array(
            item_word=item_positions, n_words=lengths, start=starts, stop=stops
        )
        covered_counts = segment_sums(lengths, lengths_to_offsets(counts))
        leaks = (
            batch.select(["key", "mark", "item_id"])
            .append_column(
                "coverage", pa.array(covered_counts / np.diff(pattern_offsets))
            )
            .append_column("tiles", to_list_array(tiles, lengths_to_offsets(counts)))
        )
        yield leaks.filter(covered_counts >= batch["needed"].to_numpy())
