"""Byte-level BPE column expressions to encode, decode, and edit token ids without re-encoding the whole text.

Token ids are computed by ``PrefixTable`` and match tiktoken's ``encode_ordinary``.
"""

import base64
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from loadwright.llm.arrays import (
    from_binary_array,
    from_lists,
    lengths_to_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from loadwright.llm.chunks import SPLIT_PATTERN, ChunkCache, chunk_boundary_mask
from loadwright.llm.execution import configure_session
from loadwright.llm.prefix_table import PrefixTable, Vocabulary

# Limits the broadcast size. Public vocabularies have at most a quarter as many tokens.
MAX_TOKENS = 1 << 20

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


class BytePairEncoding:
    """A BPE tokenizer whose vocabulary is broadcast to the executors.

    The expressions are row-wise and need no shuffle. Duplicate rows get the same result, texts are never
    truncated, other columns are ignored, and empty tables are supported.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if not all(0 <= rank < MAX_TOKENS for rank in ranks.values()):
            raise ValueError(f"ranks must be from 0 to {MAX_TOKENS - 1}")
        configure_session(spark)
        self._coder = spark.sparkContext.broadcast(BatchTokenizer(Vocabulary(ranks)))

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> Self:
        """Load a vocabulary from a local file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as token ids, without special tokens. Null or empty text gives an empty array."""
        tokenizer = self._coder
        return arrow_udf(lambda texts: tokenizer.value.encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to bytes. Return null if the array is null or contains a null or unknown id."""
        tokenizer = self._coder
        return arrow_udf(lambda id_lists: tokenizer.value.decode(id_lists), "binary")(
            ids
        )

    def round_trip(self, text: Column, as_bytes: bool = False) -> Column:
        """Return a struct of the token ids of ``text`` and their decoded bytes, using one Python worker instead of two.

        If ``as_bytes`` is set, the ids are serialized as little-endian 32-bit integers.
        """
        tokenizer = self._coder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            id_lists = tokenizer.value.encode(texts)
            ids, offsets = from_lists(id_lists)
            encoded = (
                to_binary_array(ids.astype("<u4"), offsets) if as_bytes else id_lists
            )
            return to_struct_array(
                ids=encoded, decoded=tokenizer.value.decode(id_lists)
            )

        return arrow_udf(
            encode_and_decode,
            f"ids {'binary' if as_bytes else 'array<int>'}, decoded binary",
        )(text)

    def edit(
        self, ids: Column, start: Column, stop: Column, replacement: Column
    ) -> Column:
        """Return the token ids after replacing characters ``start`` to ``stop`` of the text encoded by ``ids``.

        Only the words around the edit are re-encoded. Offsets are zero-based and clamped to the text; a null offset
        means the end. A null replacement is treated as empty. Ids that don't decode to valid UTF-8 give null.
        """
        tokenizer = self._coder
        edit_udf = arrow_udf(
            lambda *columns: tokenizer.value.edit(*columns), "array<int>"
        )
        return edit_udf(
            ids, start.cast("long"), stop.cast("long"), replacement.cast("string")
        )

    def append(self, ids: Column, text: Column) -> Column:
        """Return ``ids`` updated for the appended ``text``. This may differ from concatenating the two encodings."""
        return self.edit(ids, lit(None), lit(None), text)


class BatchTokenizer:
    """Tokenizer for Arrow batches. Each worker reuses the instance and its cache across tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """See ``BytePairEncoding.encode``."""
        return self._memory.encode(texts, self._encode_chunks)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """See ``BytePairEncoding.decode``."""
        ids, offsets = from_lists(id_lists)
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.int32)
        )
        data, token_offsets = from_binary_array(tokens)
        is_decodable = id_lists.is_valid()
        if tokens.null_count:
            is_decodable = pc.and_(
                is_decodable,
                segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets)
                == 0,
            )
        return pc.if_else(
            is_decodable, to_binary_array(data, token_offsets[offsets]), None
        )

    def edit(
        self,
        id_lists: pa.Array,
        starts: pa.Array,
        stops: pa.Array,
        replacements: pa.Array,
    ) -> pa.Array:
        """See ``BytePairEncoding.edit``."""
        ids, offsets = from_lists(id_lists)
        columns = (
            column.to_pylist()
            for column in (self.decode(id_lists), starts, stops, replacements)
        )
        return pa.array(
            list(map(self._edit_one, np.split(ids, offsets[1:-1]), *columns)),
            pa.list_(pa.int32()),
        )

    def _edit_one(
        self,
        ids: np.ndarray,
        data: bytes | None,
        start: int | None,
        stop: int | None,
        replacement: str | None,
    ) -> np.ndarray | None:
        if data is None or (text := data.decode(errors="replace")).encode() != data:
            return None
        start = len(text) if start is None else max(start, 0)
        stop = len(text) if stop is None else max(stop, start)
        start = len(text[:start].encode())
        stop = len(text[:stop].encode())
        # A chunk boundary remains valid if the characters on both sides are unchanged.
        boundaries = np.flatnonzero(chunk_boundary_mask(np.frombuffer(data, np.uint8)))
        left, right = boundaries.take(
            [
                boundaries.searchsorted(start) - 1,
                boundaries.searchsorted(stop, "right"),
            ],
            mode="clip",
        )
        edited_span = (
            data[left:start].decode() + (replacement or "") + data[stop:right].decode()
        )
        ids = ids.astype(np.int32)
        token_start, token_stop = lengths_to_offsets(
            pc.binary_length(self._spellings.take(ids)).to_numpy()
        ).searchsorted([left, right])
        return np.concatenate(
            [
                ids[:token_start],
                self._encode_chunks(pa.array([edited_span]))[0],
                ids[token_stop:],
            ]
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks in sorted order, updating a single prefix table so that common prefixes are not recomputed."""
        table = PrefixTable(self._vocabulary)
        ranks = self._vocabulary.ranks
        order = pc.sort_indices(chunks)
        ids = array("i")
        offsets = [0]
        for chunk in chunks.take(order).to_numpy(zero_copy_only=False):
            for piece in map(str.encode, _SPLIT_REGEX.findall(chunk)):
                if (token_id := ranks.get(piece.decode("latin-1"))) is not None:
                    ids.append(token_id)
                    continue
                prefix_length = 0
                for old_byte, new_byte in zip(table.data, piece):
                    if old_byte != new_byte:
                        break
                    prefix_length += 1
                table.replace(prefix_length, len(table.data), piece[prefix_length:])
                ids.fromlist(table.ids())
            offsets.append(len(ids))
        return from_lists(
            to_list_array(np.array(ids, np.int32), offsets).take(np.argsort(order))
        )

    @cached_property
    def _memory(self) -> ChunkCache:
        return ChunkCache()

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
        tokens = map(
            self._vocabulary.tokens.get, range(max(self._vocabulary.tokens) + 2)
        )
        return pa.array(
            [token and token.encode("latin-1") for token in tokens], pa.binary()
        )
