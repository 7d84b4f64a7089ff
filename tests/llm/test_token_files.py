"""Test Simple-8b encoding and token files with exact round trips and against the tokenizers library."""

from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from loadwright.llm.simple8b import BLOCK_VALUES, pack, unpack
from loadwright.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.helpers import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
)

BOUNDARY_VALUES = [
    0,
    -1,
    -(2**63),
    2**63 - 1,
    *(2**bits + delta for bits in range(1, 62) for delta in (-2, -1, 0)),
]
RUNS = strategies.lists(
    strategies.tuples(
        strategies.sampled_from(BOUNDARY_VALUES),
        strategies.sampled_from([1, 2, 5, 61, 700]),
    )
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(RUNS, strategies.integers(0, 3000), strategies.integers(0, 3000))
def test_pack_round_trips_full_arrays_and_slices(runs, start, length):
    values = [value for value, run_length in runs for _ in range(run_length)]
    packed = pack(np.array(values, np.int64))
    assert unpack(packed).tolist() == values
    assert (
        unpack(packed, start, start + length).tolist() == values[start : start + length]
    )


def test_packs_maximum_values_per_word():
    packed = pack(
        np.array([0] * 240 + [1] * 60 + [30_000, 1, 2, 3] + [50_000, 4, 5] + [-7])
    )
    assert (packed.words >> 60).tolist() == [0, 2, 12, 13, 15]
    assert int(packed.words[3]) == 13 << 60 | 5 << 40 | 4 << 20 | 50_000
    assert packed.escapes.tolist() == [-7]
    assert pack(np.full(2 * BLOCK_VALUES + 1, 50_000)).word_offsets.tolist() == [
        0,
        320,
        640,
        641,
    ]


def test_blocks_are_encoded_independently():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << np.repeat(rng.integers(0, 63, 1000), 50))
    block_words = [
        pack(values[start : start + BLOCK_VALUES]).words
        for start in range(0, len(values), BLOCK_VALUES)
    ]
    assert pack(values).words.tolist() == np.concatenate(block_words).tolist()
    assert unpack(pack(values)).tolist() == values.tolist()


def test_uncached_words_are_batched_into_few_tokenizer_inputs(
    tokenizer_dir, monkeypatch
):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    spy = Mock(
        wraps=tokenizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
        normalizer=tokenizer.normalizer,
    )
    monkeypatch.setattr(encoder, "_tokenizer", spy)
    text = " ".join(f"w{number}" for number in range(1000))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert (
        0
        < sum(np.size(call.args[0]) for call in spy.encode_batch_fast.call_args_list)
        <= 20
    )


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.none()
        | EDGE_CASE_TEXT_STRATEGY
        | strategies.text(strategies.characters(codec="utf-8"))
    )
)
def test_encode_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.usefixtures("tiny_batches", "many_partitions")
def test_writes_contiguous_token_stream_in_key_order(spark, tmp_path, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        random_text("long", 50_000),
        *(random_text(n, n) for n in range(200)),
    ]
    rows = [(None, "first"), *[(-3, "twice")] * 2, *enumerate(texts)]
    docs = create_df(
        spark,
        "doc_id long, text string, tie int, part int",
        [(*row, 1, None) for row in reversed(rows)],
    )
    write_token_files(docs, str(tmp_path / "tokens"), TextEncoder(path), end_id=-1)

    tokenizer = Tokenizer.from_file(path)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, -1]
        for _, text in rows
    ]
    actual = read_token_files(spark, str(tmp_path / "tokens")).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == list(
        zip((key for key, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


def test_empty_table(spark, tmp_path, tokenizer_dir):
    encoder = TextEncoder(str(tokenizer_dir / "byte_bpe_50k.json"))
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), encoder, end_id=0)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
