"""Corpus preprocessing pipeline: filter toxicity, deduplicate documents and passages, decontaminate, then tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

When run as a script, it checkpoints each stage to an output directory and resumes from there on restart.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from loadwright.functions.columns import make_unique_name
from loadwright.llm.cli import create_session, add_corpus_options
from loadwright.llm.decontamination import drop_leaks
from loadwright.llm.execution import repartition_if_small
from loadwright.llm.jaccard import drop_near_duplicates
from loadwright.llm.queries import is_held_out, load_multilingual_encoding, read_table
from loadwright.llm.repeats import remove_repeats
from loadwright.llm.stages import resume_stages, run_stages
from loadwright.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from loadwright.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those it scores as toxic. Texts with no words are kept."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    score_col = make_unique_name("toxicity", docs.columns)
    return (
        score_toxicity(docs, model, output=score_col)
        .where(col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest doc_id in each group. Texts with no words are kept."""
    return drop_near_duplicates(docs, Scratch(spark, "near-duplicates"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update n_chars. Drop documents whose words were all removed."""
    stats_col = make_unique_name("repeats", docs.columns)
    cleaned_df = remove_repeats(docs, Scratch(spark, "repeats"), output=stats_col)
    is_unchanged = col(f"{stats_col}.n_removed") == 0
    return (
        cleaned_df.where(
            is_unchanged | expr(f"{stats_col}.n_removed < {stats_col}.n_words")
        )
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .drop(stats_col)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Texts with no words are kept."""
    return drop_leaks(
        docs, read_table(spark, sf_dir, "benchmark"), Scratch(spark, "leaks")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and round-trip check result. Null text yields no tokens."""
    encoded_df = docs.select(
        "doc_id",
        "text",
        load_multilingual_encoding(spark).round_trip(col("text")).alias("coded"),
    )
    return encoded_df.selectExpr(
        "doc_id",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result before the next stage reads it."""
    return run_stages(
        STAGES, repartition_if_small(read_table(spark, sf_dir, "documents")), sf_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory, and print each stage's row count and output path."""
    options = add_corpus_options(
        argparse.ArgumentParser(description=__doc__)
    ).parse_args(argv)
    docs = repartition_if_small(
        read_table(create_session(options), options.tables, "documents")
    )
    for result in resume_stages(STAGES, docs, options.tables, options.output):
        print(f"{result.stage}: {result.row_count} rows in {result.path}")


if __name__ == "__main__":
    main()
