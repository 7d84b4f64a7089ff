"""Find duplicate word n-grams across a corpus without creating a row per n-gram.

A row per n-gram, with its document and position, would be several times as large as the corpus. Instead,
the corpus is split into blocks of a few megabytes. Each block emits its distinct hashes once, as one
list per hash range, and gets results back only for hashes that occur at least twice. A range therefore
receives one entry per block for an n-gram, no matter how many documents contain it.

For very large corpora, block and range sizes grow with the square root of the corpus size, so an n-gram
present in every block does not skew its range. An n-gram costs about eight shuffle bytes while the lists are
long. Beyond a terabyte the lists shrink to a few hashes, and it costs as much as a full row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import isqrt
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.functions.columns import column
from loadwright.llm.arrays import (
    from_lists,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_list_array,
)
from loadwright.llm.execution import BATCH_BYTES, keep, configure_session
from loadwright.scratch import Scratch

# A task needs about 40 times the block size in memory. This limit is sized for a 100 TB corpus.
_MOST_BATCHES_PER_BLOCK = 8


@dataclass(frozen=True)
class BlockTable:
    """A table materialized as compressed Arrow data, with one block per row of ``packed``.

    Within a block, columns have positional names (see ``schema``), except for the text column, which is
    named ``text``. The block id plus a row's index in the block gives a unique row id.
    """

    packed: DataFrame
    schema: StructType
    names: list[str]
    range_count: int

    @classmethod
    def of(cls, docs: DataFrame, text: str, scratch: Scratch) -> Self:
        """Split ``docs`` into blocks in a single pass, without a shuffle."""
        configure_session(docs.sparkSession)
        docs = docs.withColumn(text, column(text).cast("string"))
        renamed_df = docs.toDF(
            *(
                "text" if name == text else f"c{index}"
                for index, name in enumerate(docs.columns)
            )
        )
        indexed_df = renamed_df.withColumn("row", monotonically_increasing_id())
        batches_per_block = _batches_per_block(docs)
        packed_df = indexed_df.mapInArrow(
            lambda batches: _serialize_blocks(batches, batches_per_block),
            "block long, text_bytes long, content binary",
        )
        packed_df, _, metrics = keep(
            scratch, packed_df, text_bytes=coalesce(F.sum("text_bytes"), lit(0))
        )
        # Size each hash range to receive as many n-grams as a full block contains.
        num_full_blocks = metrics["text_bytes"] // (batches_per_block * BATCH_BYTES)
        range_count = max(
            num_full_blocks, 8 * docs.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            packed_df.drop("text_bytes"), renamed_df.schema, docs.columns, range_count
        )

    def with_notes(
        self,
        annotations_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``annotations_df`` on ``block`` and call ``func`` with each block's id, rows and annotations."""
        # Timestamps arrive in the session time zone, but Spark only accepts them back in UTC.
        output_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def process_block(
            key: tuple[pa.Scalar], packed: pa.Table, block_annotations: pa.Table
        ) -> pa.Table:
            return func(
                key[0].as_py(),
                _deserialize_block(packed["content"][0]),
                block_annotations,
            ).cast(output_schema)

        return (
            self.packed.groupBy("block")
            .cogroup(annotations_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def recurrences(
        self,
        hash_func: Callable[[pa.Table], np.ndarray],
        mode: Literal["total", "next_block"],
        scratch: Scratch,
    ) -> DataFrame:
        """Return per-block results for the hashes from ``hash_func`` that occur at least twice in the table.

        ``mode`` selects a hash's total count or the next block that contains it. The last such block wraps around to
        the first, so a hash repeated in only one block points to that block. Read results with ``lookup_hash_results``.
        """
        range_count = self.range_count

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, content in zip(batch["block"].to_pylist(), batch["content"]):
                    yield _partition_hashes_by_range(
                        block, hash_func(_deserialize_block(content)), range_count
                    )

        annotations_df = (
            self.packed.mapInArrow(
                build_requests,
                "range long, block long, rank long, hashes array<long>, counts array<int>",
            )
            .groupBy("range")
            .applyInArrow(
                lambda requests: _resolve_hash_requests(requests, mode),
                "block long, ranks array<int>, answers array<long>",
            )
        )
        return keep(scratch, annotations_df).rows


def lookup_hash_results(
    hashes: np.ndarray, annotations: pa.Table, default: int
) -> np.ndarray:
    """Return the ``BlockTable.recurrences`` result for each of a block's ``hashes``, or ``default`` if it occurs once."""
    results = np.full(len(hashes), default, np.int64)
    if not annotations.num_rows:
        return results
    results[from_lists(annotations["ranks"])[0]] = from_lists(annotations["answers"])[0]
    return results[np.unique(hashes, return_inverse=True)[1]]


def _batches_per_block(docs: DataFrame) -> int:
    """Choose the block size from Spark's table size estimate. This affects partitioning only, not results."""
    estimated_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(
        max(isqrt(16 * estimated_bytes) // BATCH_BYTES, 1), _MOST_BATCHES_PER_BLOCK
    )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], batches_per_block: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for indexed_table in map(
        pa.Table.from_batches, batched(filter(len, batches), batches_per_block)
    ):
        table = indexed_table.drop_columns("row").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        block = indexed_table["row"][0].as_py()
        content = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {
                "block": [block],
                "text_bytes": [table["text"].nbytes],
                "content": [content],
            }
        )


def _deserialize_block(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _partition_hashes_by_range(
    block: int, hashes: np.ndarray, range_count: int
) -> pa.RecordBatch:
    """Partition a block's sorted distinct hashes by range. ``rank`` is the sorted index of each list's first hash."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    range_ids = ((unique_hashes >> 32) * range_count >> 32).astype(np.int64)
    offsets = run_offsets(range_ids)
    return pa.record_batch(
        {
            "range": range_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block),
            "rank": offsets[:-1],
            "hashes": to_list_array(unique_hashes.view(np.int64), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _resolve_hash_requests(requests: pa.Table, mode: str) -> pa.Table:
    requests = requests.sort_by("block")
    block_ids = requests["block"].to_numpy()
    hashes, offsets = from_lists(requests["hashes"])
    request_indices = offsets_to_parent_indices(offsets)
    order = np.argsort(hashes, kind="stable")
    group_offsets = run_offsets(hashes[order])
    totals = np.empty(len(hashes), np.int64)
    totals[order] = np.repeat(
        segment_sums(from_lists(requests["counts"])[0][order], group_offsets),
        np.diff(group_offsets),
    )
    results = totals
    if mode == "next_block":
        next_indices = np.roll(order, -1)
        next_indices[group_offsets[1:] - 1] = order[group_offsets[:-1]]
        results = np.empty_like(totals)
        results[order] = block_ids[request_indices[next_indices]]
    duplicate_indices = np.flatnonzero(totals > 1)
    ranks = concat_ranges(requests["rank"].to_numpy(), np.diff(offsets))[
        duplicate_indices
    ]
    result_offsets = run_offsets(request_indices[duplicate_indices])
    return pa.table(
        {
            "block": block_ids[request_indices[duplicate_indices[result_offsets[:-1]]]],
            "ranks": to_list_array(ranks.astype(np.int32), result_offsets),
            "answers": to_list_array(results[duplicate_indices], result_offsets),
        }
    )
