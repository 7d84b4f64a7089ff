"""Table-level lineage, inferred from the table names in job specs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# Matches the name after FROM or JOIN. Queries are not parsed because they use many different SQL dialects.
_TABLE_REFERENCE_PATTERN = r"(?i)(?<!\w)(?:FROM|JOIN)\s++(?=([\w.]++))"


def extract_table_reads(steps: DataFrame) -> DataFrame:
    """Return one row per step and table its query references, with lowercase ``source_table`` and ``target_table``."""
    table_names = regexp_extract_all("source_sql", lit(_TABLE_REFERENCE_PATTERN), 1)
    return steps.where("target_table != ''").select(
        explode(array_distinct(transform(table_names, lower))).alias("source_table"),
        lower("target_table").alias("target_table"),
        "msg_key",
        "msg_ts",
    )


def build_lineage_edges(steps: DataFrame) -> DataFrame:
    """Return one row per source-target pair, with its step count, distinct job key count and last-seen time."""
    return (
        extract_table_reads(steps)
        .groupBy("source_table", "target_table")
        .agg(
            count("*").alias("step_count"),
            count_distinct("msg_key").alias("job_count"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
