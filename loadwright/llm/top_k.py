"""Exact top-k maximum inner product search.

Queries are hash-partitioned into blocks and rows into shards. Each task processes one (block, shard) pair, so
neither side has to fit in memory. A task multiplies the matrices tile by tile and selects each query's top k
without a full sort. The per-shard results are then merged by tree aggregation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from loadwright.functions.columns import column
from loadwright.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
    to_contiguous_array,
)
from loadwright.llm.execution import configure_session

_SCORES_PER_TILE = 1 << 20
_INT64_MAX = np.iinfo(np.int64).max


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    block_size: int = 8192,
    shard_size: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query, with columns query_id, rank (1-based), ``key`` and score.

    Ties are broken by ascending key. ``skip_own`` excludes rows with the same key as the query. If both sides have
    integer vectors, scores are exact longs, clamped to that type's range; otherwise they are doubles.

    Rows and queries with a null key, a null vector, or a null or non-finite component are dropped. Both sides are
    deduplicated, but queries with the same key and different vectors are ranked separately. Shorter vectors are
    zero-padded. Other columns are ignored, and the result is empty if either side is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and the fan-in at least 2")
    configure_session(rows.sparkSession)
    input_dfs = [
        df.select(column(key).alias("key"), column(vector).alias("vector"))
        for df in (queries, rows)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    element_type = "long" if is_integral else "double"
    num_blocks, num_shards = (
        max(1, -(-df.count() // size))
        for df, size in zip(input_dfs, (block_size, shard_size))
    )
    query_key_type, row_key_type = (
        df.schema["key"].dataType.simpleString() for df in input_dfs
    )

    candidates_df = (
        _partition_and_replicate(
            input_dfs[0], element_type, "block", num_blocks, "shard", num_shards
        )
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                input_dfs[1], element_type, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            lambda block, shard: _top_k_in_shard(block, shard, k, skip_own),
            f"query_id {query_key_type}, mark long, shard long, best array<struct<loss: {element_type}, key: {row_key_type}>>",
        )
    )
    while num_shards > 1:
        num_shards = -(-num_shards // fan_in)
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        candidates_df = candidates_df.groupBy(
            "query_id", "mark", expr(f"shard DIV {fan_in} AS shard")
        ).agg(merged.alias("best"))
    return candidates_df.select("query_id", posexplode(sort_array("best"))).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.key").alias(key),
        expr("0 - col.loss AS score"),
    )


def _partition_and_replicate(
    df: DataFrame,
    element_type: str,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each distinct valid vector to a partition and replicate it for every partition of the other side."""
    valid_df = df.withColumn(
        "vector", col("vector").cast(f"array<{element_type}>")
    ).where(
        "key IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    hashed_df = valid_df.distinct().withColumn("mark", xxhash64("key", "vector"))
    # Both sides often derive from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
    return hashed_df.select(
        *(col(name).alias(name) for name in hashed_df.columns),
        pmod("mark", lit(num_partitions)).alias(partition_col),
        explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))).alias(
            replica_col
        ),
    )


def _top_k_in_shard(
    queries: pa.Table, rows: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return each query's top ``k`` rows, unordered. ``loss`` is the negated score, so the best rows sort first."""
    rows = rows.sort_by("key")
    query_matrix, row_matrix = _to_matrices(queries["vector"], rows["vector"])
    keys = to_contiguous_array(rows["key"])
    query_key_ids, row_key_ids = (
        pc.index_in(table["key"], keys).fill_null(-1).to_numpy()
        for table in (queries, rows)
    )
    score_dtype = rows["vector"].type.value_type.to_pandas_dtype()
    counts = np.zeros(len(query_matrix), np.int64)
    match_indices = [np.empty(0, np.int64)]
    neg_scores = [np.empty(0, score_dtype)]
    tile_size = max(1, _SCORES_PER_TILE // max(1, len(row_matrix)))
    for start in range(0, len(query_matrix) if len(row_matrix) else 0, tile_size):
        tile = slice(start, start + tile_size)
        scores = query_matrix[tile] @ row_matrix.T
        if scores.dtype == object:
            scores = scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
        allowed = (
            query_key_ids[tile, None] != row_key_ids
            if skip_own
            else np.ones(scores.shape, bool)
        )
        query_indices, row_indices = _top_k_indices(
            scores, allowed, min(k, len(row_matrix))
        )
        counts[tile] = np.bincount(query_indices, minlength=len(scores))
        match_indices.append(row_indices)
        neg_scores.append(0 - scores[query_indices, row_indices].astype(score_dtype))
    top_matches = to_struct_array(
        loss=np.concatenate(neg_scores), key=keys.take(np.concatenate(match_indices))
    )
    result = queries.select(["key", "mark", "shard"]).rename_columns(
        ["query_id", "mark", "shard"]
    )
    return result.append_column(
        "best", to_list_array(top_matches, lengths_to_offsets(counts))
    )


def _top_k_indices(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` allowed scores. Ties go to the lowest column index."""
    scores[~allowed] = -np.inf if scores.dtype.kind == "f" else -_INT64_MAX - 1
    cutoffs = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.nonzero((scores >= cutoffs[:, None]) & allowed)
    order = np.lexsort((scores[rows, columns] == cutoffs[rows], rows))
    counts = np.bincount(rows, minlength=len(scores))
    selected = order[concat_ranges(np.zeros_like(counts), counts) < k]
    return rows[selected], columns[selected]


def _to_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to float64 matrices, or Python ints if integer scores could lose precision (from 2**53)."""
    ragged = [from_lists(vectors) for vectors in vector_columns]
    dim = min(int(np.diff(offsets).max(initial=0)) for _, offsets in ragged)
    score_bound = dim * np.prod(
        [np.abs(values, dtype=np.float64).max(initial=0) for values, _ in ragged]
    )
    matrices = []
    for values, offsets in ragged:
        lengths = np.minimum(np.diff(offsets), dim)
        matrix = np.zeros(
            (len(lengths), dim),
            object if values.dtype.kind == "i" and score_bound >= 2**53 else float,
        )
        matrix[
            offsets_to_parent_indices(lengths_to_offsets(lengths)),
            concat_ranges(0 * lengths, lengths),
        ] = values[concat_ranges(offsets[:-1], lengths)]
        matrices.append(matrix)
    return matrices
