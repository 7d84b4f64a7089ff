"""Queries that run each operator with its production settings on a directory of Parquet tables.

Results are lazy. Queries that depend on intermediate tables leave them under ``spark.checkpoint.dir``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from loadwright.llm.bpe import BytePairEncoding
from loadwright.llm.decontamination import find_leaks
from loadwright.llm.execution import repartition_if_small
from loadwright.llm.jaccard import find_near_duplicate_groups
from loadwright.llm.language import fit_languages, identify_languages
from loadwright.llm.licenses import LicenseIndex, scan_licenses
from loadwright.llm.repeats import remove_repeats
from loadwright.llm.token_files import TextEncoder, read_token_files, write_token_files
from loadwright.llm.top_k import top_k
from loadwright.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from loadwright.llm.url_filter import classify_urls
from loadwright.scratch import Scratch

_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+"

_URL_RULES = """
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training to evaluate model accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def load_multilingual_encoding(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoding:
    """Load the multilingual byte-level BPE vocabulary from ``tokenizer_dir``, falling back to TOKENIZER_DIR."""
    return BytePairEncoding.from_rank_file(
        spark, _tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a neural network fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_table(spark, folder, "labels").where(~is_held_out())
    )
    return score_toxicity(_read_texts(spark, folder), model, output="score").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr(f"int(score >= {TOXICITY_THRESHOLD}) AS predicted"),
    )


def words_left_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that fall in duplicate 35-grams, and hash the remaining words."""
    deduped_df = remove_repeats(_read_texts(spark, folder), Scratch(spark, "repeats"))
    kept_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduped_df.select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        sha2(kept_text, 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    round_trip = load_multilingual_encoding(spark).round_trip(
        col("text"), as_bytes=True
    )
    encoded_df = (
        _read_texts(spark, folder)
        .select("doc_id", round_trip.alias("coded"))
        .select("doc_id", "coded.*")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the smallest document id in its near-duplicate cluster."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), Scratch(spark, "near-duplicates")
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    path = f"{Scratch(spark, 'tokens').path}/corpus"
    encoder = TextEncoder(_tokenizer_path("byte_bpe_50k.json"))
    write_token_files(read_table(spark, folder, "documents"), path, encoder, end_id=0)
    return read_token_files(spark, path, as_bytes="<u4").selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, spark.sql(_URL_RULES), Scratch(spark, "urls")).select(
        "page_id", "judgement.*"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using centroids fitted on the training split."""
    model = fit_languages(read_table(spark, folder, "documents").where(~is_held_out()))
    return identify_languages(_read_texts(spark, folder), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(_read_texts(spark, folder), LicenseIndex()).select(
        "doc_id", "licenses"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th vector, after quantizing to steps of 1/64."""
    quantized = expr(
        "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(64 * double(x)), NULL))"
    )
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain at least half of a benchmark item, with the item and the matching tiles."""
    return find_leaks(
        _read_texts(spark, folder),
        read_table(spark, folder, "benchmark"),
        Scratch(spark, "leaks"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
