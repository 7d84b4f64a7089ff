"""Store a corpus as a single Simple-8b encoded stream of token ids, sorted by key.

The ``segments`` directory has one Parquet file per range partition, called a part. Each row is a segment:
a few megabytes of packed words containing whole documents, plus block offsets and the documents' keys and
lengths. The ``parts`` directory records each part's start offset in the stream and is written last.
Parquet is only a container. It lets Spark commit the files on any storage backend, even with task retries.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loadwright.functions.columns import column
from loadwright.llm.arrays import (
    from_binary_array,
    from_lists,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from loadwright.llm.chunks import ChunkCache, chunk_boundary_mask
from loadwright.llm.execution import configure_session
from loadwright.llm.simple8b import PackedValues, pack, unpack

MAX_TOKENIZER_BYTES = 64 << 20

_CHUNKS_PER_CONCAT = 64

# Segments are large rows, so the writer must check the row group size after every row.
_SEGMENT_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class TextEncoder:
    """Encodes Arrow batches using a Hugging Face tokenizer file, without adding special tokens."""

    def __init__(self, path: str):
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce empty lists."""
        if self._memory:
            return self._memory.encode(texts, self._encode_chunks)
        encode = self._tokenizer.encode
        ids = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _memory(self) -> ChunkCache | None:
        """The chunk cache, if safe to use. Only plain byte-level tokenizers guarantee the same ids when chunking."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        crosses_chunk_boundary = any(
            token.lstrip
            or token.rstrip
            or chunk_boundary_mask(np.frombuffer(f"a{token}".encode(), np.uint8))[
                1:-1
            ].any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            ChunkCache()
            if is_plain_byte_level
            and not tokenizer.normalizer
            and not crosses_chunk_boundary
            else None
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks, concatenating them where boundaries are preserved to reduce per-text tokenizer overhead.

        Each chunk's offsets into the ids are then recovered from the token byte lengths.
        """
        data, offsets = from_binary_array(chunks)
        split_mask = ~chunk_boundary_mask(data)[offsets]
        split_mask[::_CHUNKS_PER_CONCAT] = split_mask[-1] = True
        texts = (
            to_binary_array(data, offsets[split_mask])
            .view(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in texts), np.int32
        )
        return ids, lengths_to_offsets(self._token_sizes[ids]).searchsorted(offsets)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory in ascending ``key_col`` order.

    Null or empty texts produce only ``end_id``, and long texts are not truncated. Null keys sort first. Rows with
    duplicate keys are all written, in an order determined only by their texts. Other columns are ignored, and
    empty input produces a directory that reads back as an empty DataFrame.
    """
    configure_session(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            ids, offsets = from_lists(broadcast_encoder.value.encode(batch["text"]))
            ids = np.insert(ids.astype(np.int64), offsets[1:], end_id)
            packed = pack(ids)
            list_columns = {
                "keys": batch["key"],
                "lengths": np.diff(offsets) + 1,
            } | packed._asdict()
            segment = {
                "part": [TaskContext.get().partitionId()],
                "first": [token_offset],
                "n_ids": [len(ids)],
            }
            segment |= {
                name: to_list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                segment | {"words": [packed.words.astype("<u8").tobytes()]}
            )
            token_offset += len(ids)

    df = docs.select(
        column(key_col).alias("key"), column(text_col).cast("string").alias("text")
    )
    df = (
        df.withColumn("tie", F.hash("text"))
        .repartitionByRange("key", "tie")
        .sortWithinPartitions("key", "tie")
    )
    schema = (
        f"part long, first long, n_ids long, keys array<{df.schema['key'].dataType.simpleString()}>, "
        "lengths array<long>, words binary, escapes array<long>, word_offsets array<long>, escape_offsets array<long>"
    )
    df.mapInArrow(encode_segments, schema).write.options(
        **_SEGMENT_WRITE_OPTIONS
    ).parquet(f"{path}/segments", compression="zstd")

    part_sizes = (
        docs.sparkSession.read.parquet(f"{path}/segments")
        .groupBy("part")
        .agg(F.sum("n_ids").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, key_col: str = "doc_id", as_bytes: str | None = None
) -> DataFrame:
    """Read each document's key (as ``key_col``), start offset in the stream and token ids, including the end id.

    Ids are returned as an array of longs, or as raw bytes if ``as_bytes`` is a NumPy dtype such as ``<u4``.
    """
    configure_session(spark)
    # Small enough to broadcast: one row per write task.
    parts = broadcast(spark.read.parquet(f"{path}/parts"))
    segments = spark.read.parquet(f"{path}/segments").join(parts, "part")
    key_type = segments.schema["keys"].dataType.elementType.simpleString()
    schema = (
        f"key {key_type}, start long, ids {'binary' if as_bytes else 'array<long>'}"
    )
    return segments.mapInArrow(
        lambda batches: _decode_documents(batches, as_bytes), schema
    ).withColumnRenamed("key", key_col)


def _decode_documents(
    batches: Iterator[pa.RecordBatch], as_bytes: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            words = np.frombuffer(segment["words"].as_py(), "<u8")
            ids = unpack(
                PackedValues(
                    words,
                    *(
                        segment[name].values.to_numpy()
                        for name in PackedValues._fields[1:]
                    ),
                )
            )
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
            starts = (
                segment["part_start"].as_py() + segment["first"].as_py() + offsets[:-1]
            )
            if (
                as_bytes
                and not np.iinfo(as_bytes).min
                <= ids.min()
                <= ids.max()
                <= np.iinfo(as_bytes).max
            ):
                raise ValueError(f"some ids don't fit the type {as_bytes}")
            ids_per_doc = (
                to_binary_array(ids.astype(as_bytes), offsets)
                if as_bytes
                else to_list_array(ids, offsets)
            )
            yield pa.record_batch(
                {"key": segment["keys"].values, "start": starts, "ids": ids_per_doc}
            )
