"""Exact Jaccard similarity self-join on word shingles using prefix filtering (PPJoin+; Xiao et al., 2008).

Shingles are ordered by ascending document frequency across the corpus. Two sets can only meet the
threshold if their prefixes in that order share a shingle, so prefix shingles are the join key.
Length, positional and suffix filters prune the candidate pairs, and each remaining pair is verified once.

Three optimizations keep the cost proportional to the corpus size. Shingles unique to one document only
count towards its set size, so most documents never enter the join. Identical sets are deduplicated into
one node. When computing components, pairs already connected by verified edges are never generated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count,
    expr,
    first,
    isnull,
    lit,
    struct,
)

from loadwright.functions.columns import column
from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from loadwright.llm.blocks import BlockTable, lookup_hash_results
from loadwright.llm.components import connected_components
from loadwright.llm.execution import keep
from loadwright.llm.skew import attach, salt, with_group_aggregates
from loadwright.llm.words import Words
from loadwright.scratch import Scratch, WriteResult

# Maximum recursion depth of the suffix filter before it falls back to exact verification.
_SUFFIX_DEPTH = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    threshold: float = 0.75,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, n_shingles and component_id, the smallest key in its connected component.

    Each text is represented by its distinct shingles of ``width`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two rows match if their shingle sets have a Jaccard
    similarity of at least ``threshold``, using exact arithmetic.

    Null or blank texts have no shingles and no matches. Long texts are not truncated. Duplicate rows are all
    returned and match each other; equal keys alone do not make a match. The component_id is null only if
    every key in the group is null. Other columns are ignored, and empty input produces empty output.
    The result remains readable as long as ``scratch`` exists.
    """
    with Scratch(scratch.spark, "jaccard") as temp_scratch:
        join = _SimilarityJoin.of(
            _build_text_blocks(docs, key, text, temp_scratch),
            "c0",
            threshold,
            width,
            temp_scratch,
        )
        groups = join.groups().selectExpr(
            "key", "size AS n_shingles", "first.key AS component_id"
        )
        return keep(scratch, groups).rows.withColumnRenamed("key", key)


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    threshold: float = 0.75,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest key per group from ``find_near_duplicate_groups``, preserving all columns."""
    blocks = BlockTable.of(docs, text, scratch)
    internal_key = blocks.schema.names[
        [name.lower() for name in blocks.names].index(key.lower())
    ]
    with Scratch(scratch.spark, "jaccard") as temp_scratch:
        groups = _SimilarityJoin.of(
            blocks, internal_key, threshold, width, temp_scratch
        ).groups()
        duplicates = keep(
            scratch, groups.where("row != first.row").select("block", "row")
        ).rows

    def drop_duplicate_rows(
        block: int, rows: pa.Table, block_duplicates: pa.Table
    ) -> pa.Table:
        return rows.take(
            np.delete(
                np.arange(rows.num_rows), block_duplicates["row"].to_numpy() - block
            )
        )

    return blocks.with_notes(duplicates, drop_duplicate_rows, blocks.schema).toDF(
        *blocks.names
    )


def find_similar_pairs(
    docs: DataFrame,
    scratch: Scratch,
    threshold: float = 0.75,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matches underlying ``find_near_duplicate_groups``, without expanding identical sets into pairs.

    The first DataFrame maps each row's ``key`` to its representative, the smallest key with the same shingle
    set. The second has left, right and similarity for each matching pair of representatives. Unlike the
    groups alone, it grows quadratically with the size of a near-duplicate group.
    """
    with Scratch(scratch.spark, "jaccard") as temp_scratch:
        join = _SimilarityJoin.of(
            _build_text_blocks(docs, key, text, temp_scratch),
            "c0",
            threshold,
            width,
            temp_scratch,
        )
        members = join.with_first(join.members(), "node").selectExpr(
            "key", "first.key AS representative"
        )
        edges = join.verified(
            _find_cross_group_candidates(
                join.postings().withColumn("group", col("node")), temp_scratch
            )
        ).rows
        for side, other_side, key_alias in (("x", "y", "x_key"), ("y", "x", "y_key")):
            edges = attach(
                edges,
                join.nodes.selectExpr(f"node AS {side}", f"key AS {key_alias}"),
                [side],
                other_side,
            )
        sorted_keys = array_sort(array("x_key", "y_key"))
        pairs = edges.select(
            sorted_keys[0].alias("left"), sorted_keys[1].alias("right"), "similarity"
        )
        return (
            keep(scratch, members).rows.withColumnRenamed("key", key),
            keep(scratch, pairs).rows,
        )


def _build_text_blocks(
    docs: DataFrame, key: str, text: str, scratch: Scratch
) -> BlockTable:
    return BlockTable.of(
        docs.select(column(key).alias("key"), column(text).alias("text")),
        "text",
        scratch,
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Self-join state: ``sets`` has one row per document, and ``nodes`` one per distinct set that may match.

    A set's tokens encode the shingles it shares with other documents. They are ordered rarest first, after
    its unshared shingles. The digest is null unless the set has a token in its prefix.
    """

    sets: DataFrame
    nodes: DataFrame
    threshold: Fraction
    work: Scratch

    @classmethod
    def of(
        cls,
        blocks: BlockTable,
        key: str,
        threshold: float,
        width: int,
        scratch: Scratch,
    ) -> Self:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs at least one word"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        frequencies = blocks.recurrences(
            lambda rows: _build_shingle_sets(rows["text"], width)[0], "total", scratch
        )
        key_type = blocks.schema[key].dataType.simpleString()
        sets = blocks.with_notes(
            frequencies,
            lambda block, rows, counts: _build_ordered_sets(
                block, rows[key], rows["text"], counts, exact_threshold, width
            ),
            f"block long, row long, key {key_type}, size long, digest binary, tokens array<long>",
        )
        sets = keep(scratch, sets).rows
        nodes = (
            sets.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("row").alias("node"), F.min("key"), first("size"), first("tokens")
            )
            .toDF("digest", "node", "key", "size", "tokens")
        )
        return cls(sets, keep(scratch, nodes).rows, exact_threshold, scratch)

    def members(self) -> DataFrame:
        """Return the documents that may have matches, each with its node ID."""
        candidate_docs = self.sets.where("digest IS NOT NULL").drop("tokens")
        return keep(
            self.work,
            attach(
                candidate_docs, self.nodes.select("digest", "node"), ["digest"], "row"
            ),
        ).rows

    def postings(self) -> DataFrame:
        """Return one row per node and prefix token, with the node's size and reach.

        ``reach`` is the largest set size the node can match if this is the first common token. Requiring
        each size to be within the other node's reach applies both the length and the positional filter.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_length = f"size(tokens) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1"
        return self.nodes.selectExpr(
            "*",
            "size(tokens) AS shared",
            f"posexplode(slice(tokens, 1, int({prefix_length}))) AS (place, token)",
        ).selectExpr(
            "token",
            "node",
            "size",
            f"(shared - place) * {numerator + denominator}L DIV {numerator} - size AS reach",
        )

    def verified(self, pairs: WriteResult) -> WriteResult:
        """Filter distinct ``pairs`` of nodes x and y to those that meet the threshold, adding their similarity."""
        if not pairs.row_count:
            return pairs._replace(rows=pairs.rows.withColumn("similarity", lit(0.0)))
        candidates, threshold = pairs.rows, self.threshold
        for side, other_side in (("x", "y"), ("y", "x")):
            sets = self.nodes.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"tokens AS {side}_tokens"
            )
            salted_sets = (
                pairs.rows.select(side, salt(other_side).alias("salt"))
                .distinct()
                .join(sets, side)
            )
            candidates = candidates.withColumn("salt", salt(other_side)).join(
                salted_sets, [side, "salt"]
            )
        edges = candidates.mapInArrow(
            lambda batches: _verify_candidates(batches, threshold),
            "x long, y long, similarity double",
        )
        return keep(self.work, edges)

    def groups(self) -> DataFrame:
        """Return every document with the key and row ID of the first document in its component."""
        nodes = self.nodes.join(self._roots(), "node", "left").selectExpr(
            "digest", "coalesce(root, node) AS root"
        )
        candidate_docs = self.sets.where("digest IS NOT NULL").drop("tokens")
        return self.with_first(
            keep(self.work, attach(candidate_docs, nodes, ["digest"], "row")).rows,
            "root",
        )

    def with_first(self, candidate_docs: DataFrame, group_col: str) -> DataFrame:
        """Return every document with a ``first`` struct: its group's first document, or itself if not a candidate."""
        sort_key = struct(isnull("key").alias("is_null"), "key", "row")
        grouped = with_group_aggregates(
            candidate_docs, group_col, "row", first=F.min(sort_key)
        )
        singletons = self.sets.where("digest IS NULL").select(
            "block", "row", "key", "size", sort_key.alias("first")
        )
        return grouped.select(*singletons.columns).union(singletons)

    def _roots(self) -> DataFrame:
        """Map each matched node to the smallest node in its connected component.

        Nodes that share a token are first compared with its pivot, the node with the smallest fraction of
        rarer shingles. This connects a near-duplicate group using roughly one pair per member. A second
        pass compares nodes that share a token but are not yet connected.
        """
        pivot_expr = F.max(
            struct(expr("reach / size").alias("slack"), "node", "size", "reach")
        )
        postings = with_group_aggregates(
            self.postings(), "token", "node", pivot=pivot_expr, holders=count("*")
        )
        postings = keep(
            self.work,
            postings.where("holders > 1 AND pivot.slack >= 1").drop("holders"),
        ).rows
        pivot_candidates = postings.where(
            "node != pivot.node AND size <= pivot.reach AND pivot.size <= reach"
        )
        pivot_pairs = keep(
            self.work, _distinct_pairs(pivot_candidates, "node", "pivot.node")
        )
        roots = connected_components(
            self.verified(pivot_pairs).rows.select("x", "y"), self.work
        )

        groups = self.nodes.join(roots, "node", "left").selectExpr(
            "node", "coalesce(root, node) AS group"
        )
        groups = keep(self.work, groups).rows
        grouped_postings = postings.drop("pivot").join(groups, "node")
        cross_group_matches = self.verified(
            _find_cross_group_candidates(grouped_postings, self.work, pivot_pairs.rows)
        )
        if not cross_group_matches.row_count:
            return roots
        group_edges = cross_group_matches.rows
        for side, other_side in (("x", "y"), ("y", "x")):
            group_edges = attach(
                group_edges, groups.toDF(side, f"{side}_group"), [side], other_side
            )
        group_roots = connected_components(
            keep(self.work, group_edges.select("x_group", "y_group")).rows, self.work
        )
        regrouped = attach(
            groups, group_roots.toDF("group", "root"), ["group"], "node", "left"
        )
        return regrouped.selectExpr("node", "coalesce(root, group) AS root")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.selectExpr(
        f"least({left_col}, {right_col}) AS x",
        f"greatest({left_col}, {right_col}) AS y",
    ).distinct()


def _find_cross_group_candidates(
    postings: DataFrame, scratch: Scratch, checked_pairs: DataFrame | None = None
) -> WriteResult:
    """Return cross-group node pairs that pass the filters on a shared prefix token, excluding ``checked_pairs``.

    A cell is a salted bucket of one group's postings for a token. Postings are joined to per-cell bounds first,
    then only to the members of cells that may match. This avoids generating pairs within a group.
    """
    flagged = with_group_aggregates(
        postings, "token", "node", is_mixed=F.min("group") != F.max("group")
    )
    postings = keep(scratch, flagged.where("is_mixed").drop("is_mixed")).rows
    cell_members = postings.where("reach >= size").select(
        "token", "group", salt("node"), "node", "size", "reach"
    )
    cell_members = cell_members.toDF(
        "token", "cell_group", "cell", "other", "other_size", "other_reach"
    )
    cell_bounds = cell_members.groupBy("token", "cell_group", "cell").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
    )
    candidate_cells = attach(postings, cell_bounds, ["token"], "node").where(
        "group != cell_group AND least_size <= least(size, reach) AND size <= most_reach"
    )
    joined = candidate_cells.join(cell_members, ["token", "cell_group", "cell"])
    pairs = _distinct_pairs(
        joined.where("other_size <= least(size, reach) AND size <= other_reach"),
        "node",
        "other",
    )
    return keep(
        scratch,
        (
            pairs
            if checked_pairs is None
            else pairs.join(checked_pairs, ["x", "y"], "left_anti")
        ),
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as values and offsets."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    counts = words.counts
    ngram_counts = np.maximum(counts - width + 1, 0)
    short_rows = np.flatnonzero((counts > 0) & (ngram_counts == 0))
    positions = concat_ranges(np.ones_like(short_rows), counts[short_rows]).astype(
        np.uint64
    )
    positional_hashes = mix64(
        words.hashes[concat_ranges(words.offsets[short_rows], counts[short_rows])]
        + positions * GOLDEN_RATIO_64
    )
    hashes = np.insert(
        words.grams(width)[0],
        lengths_to_offsets(ngram_counts)[short_rows],
        segment_sums(positional_hashes, lengths_to_offsets(counts[short_rows])),
    )
    offsets = lengths_to_offsets(np.maximum(ngram_counts, counts > 0))
    _sort_segments(hashes, offsets)
    distinct_indices = run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()


def _build_ordered_sets(
    block: int,
    keys: pa.ChunkedArray,
    texts: pa.ChunkedArray,
    counts: pa.Table,
    threshold: Fraction,
    width: int,
) -> pa.Table:
    hashes, offsets = _build_shingle_sets(texts, width)
    frequencies = lookup_hash_results(hashes, counts, 1)
    sizes = np.diff(offsets)
    shared_counts = segment_sums(frequencies > 1, offsets)
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    token_mask = (frequencies > 1) & np.repeat(is_candidate, sizes)
    # A token's high bits encode the shingle's log frequency, and the remaining bits come from its hash.
    frequency_buckets = np.minimum(3 * np.log2(frequencies[token_mask]), 127).astype(
        np.int64
    )
    tokens = frequency_buckets << 56 | (hashes[token_mask] >> 8).astype(np.int64)
    token_offsets = lengths_to_offsets(shared_counts * is_candidate)
    _sort_segments(tokens, token_offsets)
    digests = np.column_stack(
        [segment_sums(hashes, offsets), segment_sums(mix64(hashes), offsets)]
    )
    return pa.table(
        {
            "block": np.full(len(sizes), block),
            "row": block + np.arange(len(sizes)),
            "key": keys,
            "size": sizes,
            "digest": pc.if_else(
                is_candidate,
                to_binary_array(digests.ravel(), 2 * np.arange(len(offsets))),
                None,
            ),
            "tokens": to_list_array(tokens, token_offsets),
        }
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        sizes = batch["x_size"].to_numpy() + batch["y_size"].to_numpy()
        min_overlaps = -(-sizes * numerator // (numerator + denominator))
        token_sets = [
            np.split(tokens, offsets[1:-1])
            for tokens, offsets in map(
                from_lists, (batch["x_tokens"], batch["y_tokens"])
            )
        ]
        overlaps = np.fromiter(
            map(_filtered_overlap, *token_sets, min_overlaps.tolist()),
            np.int64,
            len(batch),
        )
        scored_pairs = batch.select(["x", "y"]).append_column(
            "similarity", pa.array(overlaps / (sizes - overlaps))
        )
        yield scored_pairs.filter(overlaps >= min_overlaps)


def _filtered_overlap(x: np.ndarray, y: np.ndarray, needed: int) -> int:
    """Return the number of common tokens, or 0 if the suffix filter shows it is less than ``needed``."""
    if min(len(x), len(y)) < needed:
        return 0
    prefix_end = min(x[len(x) - needed], y[len(y) - needed])
    x_split = x.searchsorted(prefix_end, "right")
    y_split = y.searchsorted(prefix_end, "right")
    prefix_overlap = _intersection_size(x[:x_split], y[:y_split])
    if (
        prefix_overlap + _overlap_upper_bound(x[x_split:], y[y_split:], _SUFFIX_DEPTH)
        < needed
    ):
        return 0
    return prefix_overlap + _intersection_size(x[x_split:], y[y_split:])


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    return (
        np.count_nonzero(y.take(y.searchsorted(x), mode="clip") == x) if len(y) else 0
    )


def _overlap_upper_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap by recursively splitting both sets at the median token of ``y``."""
    if not (depth and len(x) and len(y)):
        return min(len(x), len(y))
    middle = len(y) // 2
    x_split = x.searchsorted(y[middle])
    found = int(x_split < len(x) and x[x_split] == y[middle])
    left_bound = _overlap_upper_bound(x[:x_split], y[:middle], depth - 1)
    return (
        left_bound
        + found
        + _overlap_upper_bound(x[x_split + found :], y[middle + 1 :], depth - 1)
    )
