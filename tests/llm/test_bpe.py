"""Test byte-pair encoding against tiktoken and a naive pairwise-merge reference."""

import base64

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from loadwright.llm.arrays import from_binary_array
from loadwright.llm.bpe import BatchTokenizer, BytePairEncoding
from loadwright.llm.chunks import SPLIT_PATTERN, ChunkCache
from loadwright.llm.prefix_table import PrefixTable, Vocabulary
from tests.helpers import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
UNICODE_TEXT = strategies.text(
    strategies.characters(max_codepoint=0x3100, exclude_categories=["Cn"])
)
ABC_BYTES = strategies.text("abc", max_size=40).map(str.encode)
# Ranks are in arbitrary order, so a token may rank before its own parts or be unreachable by merging.
ARBITRARY_RANKS = strategies.lists(
    strategies.text("abc", min_size=2, max_size=4).map(str.encode), unique=True
).map(lambda tokens: {token: rank for rank, token in enumerate(SINGLE_BYTES + tokens)})


def read_ranks(tokenizer_dir) -> dict[bytes, int]:
    lines = map(
        bytes.split,
        (tokenizer_dir / "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines(),
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_dir)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def coder(ranks):
    return BatchTokenizer(Vocabulary(ranks))


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=400)
@given(ARBITRARY_RANKS, ABC_BYTES, ABC_BYTES, ABC_BYTES, ABC_BYTES)
def test_prefix_table_matches_reference_after_append_and_replace(
    arbitrary_ranks, prefix, old, suffix, new
):
    table = PrefixTable(Vocabulary(arbitrary_ranks))
    for part in (prefix, old, suffix):
        table.append(part)
    assert table.ids() == reference_bpe_encode(prefix + old + suffix, arbitrary_ranks)
    table.replace(len(prefix), len(prefix + old), new)
    assert table.data == prefix + new + suffix
    for length in range(0, len(table.data) + 1, 3):
        assert table.ids(length) == reference_bpe_encode(
            table.data[:length], arbitrary_ranks
        )


@settings(deadline=None, max_examples=500)
@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY | UNICODE_TEXT))
def test_encode_matches_tiktoken_and_round_trips(coder, expected, texts):
    ids = coder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected, texts))
    assert coder.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=500)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_reencoding(
    coder, expected, prefix, old, suffix, new
):
    ids = pa.array([expected(prefix + old + suffix)], pa.list_(pa.int32()))
    edited_ids = coder.edit(
        ids, pa.array([len(prefix)]), pa.array([len(prefix + old)]), pa.array([new])
    )
    assert edited_ids.to_pylist() == [expected(prefix + new + suffix)]


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.lists(
            strategies.text("ab\x00", min_size=1, max_size=20), max_size=9
        ),
        min_size=5,
    )
)
def test_cache_collisions_do_not_affect_results(batches):
    def encode_as_bytes(chunks):
        data, offsets = from_binary_array(chunks)
        return data.astype("int32"), offsets

    cache = ChunkCache(slot_bits=5)
    for text in map(" ".join, batches * 2):
        assert cache.encode(pa.array([text]), encode_as_bytes).to_pylist() == [
            list(text.encode())
        ]


@pytest.mark.usefixtures("tiny_batches")
def test_round_trip_and_append_handle_edge_cases(spark, ranks, expected):
    encoding, texts = BytePairEncoding(spark, ranks), [
        *EDGE_CASE_TEXTS,
        random_text("long", 100_000),
    ]
    df = documents(spark, texts).withColumn("ids", encoding.encode(col("text")))
    rows = df.select(
        "ids", encoding.decode(col("ids")), encoding.append(col("ids"), lit("s it"))
    ).collect()
    texts = [text or "" for text in texts]
    assert list(map(tuple, rows)) == [
        (expected(text), text.encode(), expected(text + "s it")) for text in texts
    ]
    assert documents(spark, []).select(encoding.encode(col("text"))).collect() == []

    invalid_df = create_df(
        spark, "ids array<int>", [(None,), ([1, None],), ([-1],), ([10**6],), ([],)]
    )
    actual = invalid_df.select(
        encoding.decode(col("ids")), encoding.append(col("ids"), lit(None))
    ).collect()
    assert list(map(tuple, actual)) == [*[(None, None)] * 4, (b"", [])]
