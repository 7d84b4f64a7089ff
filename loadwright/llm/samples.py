"""Size-bounded stratified sampling of labelled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    least,
    lit,
    octet_length,
    xxhash64,
)

from loadwright.llm.arrays import lengths_to_offsets, run_offsets
from loadwright.llm.execution import keep
from loadwright.scratch import Scratch

MAX_LABELS = 1000


def sampling_metadata(text: Column) -> list[Column]:
    """Return the hash and byte size columns that ``sample_per_label`` uses to avoid shuffling the text itself."""
    return [xxhash64(text).alias("draw"), octet_length(text).alias("size")]


def sample_per_label(
    texts_df: DataFrame, metadata_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per label, returning columns label, draw and text.

    ``metadata_df`` contains the label and ``sampling_metadata`` of each labelled text, and ``texts_df`` has a
    text column. Texts are added untruncated until a label reaches ``max_rows`` or ``max_bytes``. Null labels
    and null or empty texts are excluded. The sample is independent of ids and partitioning.
    """
    metadata_df = (
        metadata_df.where("label IS NOT NULL AND size > 0")
        .select("label", "draw", "size")
        .distinct()
    )
    with Scratch(metadata_df.sparkSession, "sample") as scratch:
        candidates = _select_lowest_hashes(
            keep(scratch, metadata_df).rows, max_rows, max_bytes
        )
    label_offsets = run_offsets(candidates["label"].to_numpy())
    label_starts = np.repeat(label_offsets[:-1], np.diff(label_offsets))
    byte_offsets = lengths_to_offsets(candidates["size"].to_numpy())
    within_limits = (np.arange(len(label_starts)) - label_starts < max_rows) & (
        byte_offsets[:-1] - byte_offsets[label_starts] < max_bytes
    )
    selected_df = metadata_df.sparkSession.createDataFrame(
        candidates.filter(within_limits), metadata_df.schema
    )
    sample_df = texts_df.select("text", *sampling_metadata(col("text"))).join(
        broadcast(selected_df), ["draw", "size"]
    )
    return sample_df.select("label", "draw", "text").distinct()


def _select_lowest_hashes(
    metadata_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect sorted candidates, oversampling each label to about twice its sample size plus 100 rows."""
    label_totals = (
        metadata_df.groupBy("label")
        .agg(count("*"), F.sum(least("size", lit(max_bytes))))
        .take(MAX_LABELS + 1)
    )
    if len(label_totals) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    if fractions := {
        label: 2 * min(max_rows / n_rows, max_bytes / n_bytes) + 100 / n_rows
        for label, n_rows, n_bytes in label_totals
    }:
        fraction = create_map(
            *(lit(item) for pair in fractions.items() for item in pair)
        )[col("label")]
        metadata_df = metadata_df.where(col("draw") / 2.0**64 + 0.5 <= fraction)
    return metadata_df.toArrow().sort_by(
        [(name, "ascending") for name in metadata_df.columns]
    )
