"""Test the pipeline end to end on a synthetic corpus with a known case for each stage."""

import pytest

import corpus_pipeline
from tests.helpers import row_multiset, create_df, write_parquet
from tests.llm.test_bpe import make_tiktoken_encoding, read_ranks
from tests.llm.texts import apply_random_edits, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity int, repeats int"
ITEM = random_text("item", 20)
PASSAGE = random_text("passage", 60)
ORIGINAL = random_text("original", 200)

CLEAN_DOCS = {n: random_text(n, 60) for n in range(100)} | {
    100: None,
    101: "",
    102: random_text("long", 30_000),
    103: ORIGINAL,
}
TOXIC_DOCS = {
    n: f"{random_text(n, 30)} grobnik {random_text(-n, 30)}" for n in range(200, 250)
}
DUPLICATE_DOCS = {300: ORIGINAL, 301: apply_random_edits(ORIGINAL, 1, 2)}
SHARED_PASSAGE_DOCS = {n: f"{random_text(n, 80)} {PASSAGE}" for n in (400, 401)}
DROPPED_DOCS = {402: PASSAGE, 500: f"{random_text(500, 40)} {ITEM}"}


def row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, None, "web", None if text is None else len(text), 1, 2


@pytest.fixture
def folder(tmp_path) -> str:
    write_parquet(
        tmp_path / "labels.parquet",
        "doc_id long, toxic int",
        [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS],
    )
    write_parquet(
        tmp_path / "benchmark.parquet", "item_id long, text string", [(1, ITEM)]
    )
    write_parquet(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [])
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(
    spark, scratch, folder, tokenizer_dir
):
    clean = CLEAN_DOCS | {None: random_text("no id", 50)}
    trimmed = {n: f"{random_text(n, 80)} " for n in SHARED_PASSAGE_DOCS}
    expected_by_stage = [
        [
            *(clean | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | DROPPED_DOCS).items(),
            (0, CLEAN_DOCS[0]),
        ],
        (clean | SHARED_PASSAGE_DOCS | DROPPED_DOCS).items(),
        (clean | trimmed | {500: DROPPED_DOCS[500]}).items(),
        (clean | trimmed).items(),
    ]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [row(*pair) for pair in [*expected_by_stage[0], *TOXIC_DOCS.items()]],
    )
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs.dtypes
        docs = scratch.keep(stage(spark, docs, folder)).rows
        assert docs.dtypes == input_dtypes and row_multiset(docs) == row_multiset(
            row(*pair) for pair in expected
        ), name

    encode = make_tiktoken_encoding(read_ranks(tokenizer_dir)).encode_ordinary
    encoded = corpus_pipeline.encode(spark, docs, folder).collect()
    assert {doc.doc_id: doc.ids for doc in encoded} == {
        doc_id: encode(text or "") for doc_id, text in expected_by_stage[-1]
    }
    assert all(doc.round_trips and doc.n_tokens == len(doc.ids) for doc in encoded)


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
