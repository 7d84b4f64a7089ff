"""Schema inference for JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, expr, isnull
from pyspark.sql.types import LongType

from loadwright.functions.columns import column
from loadwright.functions.json_text import (
    json_type_of,
    parse_object_members,
    parse_json_value,
)


def infer_member_types(documents: DataFrame, json_col: str) -> DataFrame:
    """Return one row per top-level member of the JSON objects in ``json_col``, with its inferred Spark type.

    Documents are not sampled, so a single outlier changes the type. Integers that fit in 64 bits are
    inferred as bigint, other numbers as double, and mixed types (or only nulls) as string.
    """
    members = documents.select(
        explode(parse_object_members(column(json_col))).alias("member_name", "value")
    )
    value = col("value")
    inferred_type_sql = """
        CASE count(kind)
            WHEN 0 THEN 'string'
            WHEN count(whole) THEN 'bigint'
            WHEN count_if(kind = 'number') THEN 'double'
            WHEN count_if(kind = 'boolean') THEN 'boolean'
            WHEN count_if(kind = 'object') THEN 'struct'
            WHEN count_if(kind = 'array') THEN 'array'
            ELSE 'string'
        END
    """
    return (
        members.select(
            "member_name",
            json_type_of(value).alias("kind"),
            parse_json_value(value, LongType()).alias("whole"),
        )
        .groupBy("member_name")
        .agg(
            expr(inferred_type_sql).alias("inferred_type"),
            count("*").alias("doc_count"),
            count_if(isnull("kind")).alias("null_count"),
        )
    )
