"""Tests that query plans scale to large tables through predicate pushdown and skew join handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loadwright import Field, FieldMap
from loadwright.operators import keys, merge
from tests.helpers import create_df, get_executed_plan, session_settings


@pytest.fixture
def stored(spark, lake) -> DataFrame:
    """Save and return a skewed table in which a third of the rows share one key."""
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "md5(string(id)) AS text"
    )
    return lake.save("t", df)


@pytest.fixture
def as_if_large(spark, many_partitions):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE partition size thresholds."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, spark_conf):
        yield


def uses_skew_join(df: DataFrame) -> bool:
    df.collect()
    return "skew=true" in get_executed_plan(df)


def aggregates_before_joining(df: DataFrame) -> bool:
    """Return whether an aggregation runs before the final join. Plans are printed with the last operator first."""
    return re.findall("Join|Aggregate", get_executed_plan(df))[:2] == [
        "Join",
        "Aggregate",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_key_joins_use_skew_join_when_both_sides_are_skewed(stored):
    changes_df = merge.compute_net_changes(
        stored.withColumn(merge.ARRIVAL_ORDER_COLUMN, col("text")),
        ["key"],
        stored.columns,
    )
    assert uses_skew_join(merge.upsert(stored, changes_df, ["key"], stored.columns))
    assert uses_skew_join(keys.semi_join(stored, stored, ["key"]))
    assert uses_skew_join(keys.anti_join(stored, stored, ["key"]))


@pytest.mark.usefixtures("as_if_large")
def test_delete_by_subquery_uses_skew_join(lake, stored):
    condition = expr(
        f"EXISTS (SELECT 1 FROM {lake.database}.t b WHERE b.key - 1 = a.key AND b.key != 7)"
    )
    assert uses_skew_join(merge.delete_where(stored.alias("a"), condition))


def test_mapped_query_prunes_columns_and_pushes_down_filters(lake, stored):
    plan = get_executed_plan(
        lake.query(FieldMap([Field("key", "id")]).wrap("SELECT * FROM t WHERE key = 5"))
    )
    assert "EqualTo(key,5)" in plan and "ReadSchema: struct<key:bigint>" in plan


def test_read_keys_prunes_columns_and_pushes_down_batch_key_range(spark, lake, stored):
    plan = get_executed_plan(
        lake.table("t").read_keys(
            ["key"], near=create_df(spark, "key bigint", [(10,), (20,)])
        )
    )
    assert (
        "GreaterThanOrEqual(key,10), LessThanOrEqual(key,20)" in plan
        and "ReadSchema: struct<key:bigint>" in plan
    )
