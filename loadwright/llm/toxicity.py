"""Toxicity scores for a corpus: fit a small recurrent network on labelled texts, then score every text without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from loadwright.functions.columns import column
from loadwright.llm.execution import configure_session
from loadwright.llm.samples import sampling_metadata, sample_per_label
from loadwright.llm.toxicity_model import ToxicityModel, ToxicitySettings

TOXICITY_THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on a sample, bounded by ``settings``, of the ``docs`` whose ``key`` has a ``label`` of 0 or 1.

    Rows with a null key, label or text are ignored, and texts are deduplicated per label. If either class
    has no texts (e.g. the tables are empty), the model scores every text below ``TOXICITY_THRESHOLD``.
    """
    texts_df = docs.select(column(key).alias("key"), column(text).alias("text"))
    distinct_labels_df = labels.select(
        column(key).alias("key"), column(label).cast("boolean").alias("label")
    ).distinct()
    metadata_df = texts_df.select("key", *sampling_metadata(col("text"))).join(
        distinct_labels_df, "key"
    )
    sample = sample_per_label(
        texts_df, metadata_df, settings.sample_rows, settings.sample_bytes
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    (toxic_prior,) = distinct_labels_df.agg(avg(col("label").cast("int"))).first()
    return ToxicityModel.fit(
        sample["text"], sample["label"].to_numpy(), toxic_prior, settings
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add an ``output`` column with the maximum toxicity probability (0 to 1) over the windows of ``text``.

    Long texts are not truncated: every window is scored. Null texts and texts without words score 0.
    Duplicate rows are preserved, an existing ``output`` column is replaced, and no shuffle is needed.
    The size of the broadcast model is bounded by its settings.
    """
    configure_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = arrow_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return docs.withColumn(output, score_udf(column(text).cast("string")))
