"""Skew-tolerant filtering and deduplication by key.

Keys follow unique index semantics: they match only if every key column is non-null and equal.

Before a join, the right side is aggregated to one row per key, which shrinks hot keys before the
shuffle. Adaptive query execution then splits skewed partitions on the left side, but only if the
join has its own shuffle on both sides. The aggregations therefore wrap their keys in a struct,
which prevents Spark from reusing their partitioning for the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, max_by, struct
from pyspark.sql.types import DateType, IntegralType

from loadwright.functions.columns import all_not_null, column, columns, quoted


def key_join_condition(
    keys: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    """Build the equi-join condition on ``keys`` for two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{quoted(key)} = {right_alias}.{quoted(key)}" for key in keys
        )
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` value for each key."""
    latest_row = max_by(struct(*columns(df.columns)), struct(column(order_col)))
    return df.groupBy(*columns(keys)).agg(latest_row.alias("_last")).select("_last.*")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``, including rows with a null key column."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = (
        other_df.select(struct(*columns(keys)).alias("_key"))
        .distinct()
        .select("_key.*")
    )
    return df.alias("own").join(
        other_keys.alias("other"), key_join_condition(keys, "own", "other"), how
    )


def anti_join_unique(
    unique_df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``anti_join``, for rows with unique keys. No skew handling is needed, which saves a shuffle."""
    existing_keys = existing.select(*columns(keys)).distinct()
    return unique_df.alias("new").join(
        existing_keys.alias("old"), key_join_condition(keys, "new", "old"), "left_anti"
    )


def get_key_ranges(
    df: DataFrame, keys: Sequence[str]
) -> dict[str, list[int | date | None]]:
    """Return the min and max of each integer or date key column. Both are None if it has no non-null values.

    Timestamps without time zone are excluded because Spark's Parquet reader cannot use them for data skipping.
    """
    fields = df.select(*columns(keys)).schema
    names = [
        field.name
        for field in fields
        if isinstance(field.dataType, IntegralType | DateType)
    ]
    bounds = [array(F.min(key), F.max(key)) for key in columns(names)]
    return dict(zip(names, df.agg(*bounds).first(), strict=True)) if names else {}


def filter_by_key_ranges(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the key ranges of ``other_df``, using literal bounds to allow predicate pushdown."""
    for name, bounds in get_key_ranges(other_df, keys).items():
        df = df.where(column(name).between(*map(lit, bounds)))
    return df


def range_partition_expr(key: str, width: int) -> str:
    """Return a SQL expression that range-partitions an increasing integer key, colocating nearby keys.

    Partition numbers wrap around after 4,096 ranges, which caps the partition count even for sparse keys.
    """
    return f"int(pmod({key} DIV {width}, 4096))"


def find_new_rows(
    incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return one incoming row per key not in ``existing``, plus every incoming row with a null key column."""
    deduplicated = incoming.where(all_not_null(keys)).dropDuplicates(list(keys))
    new_rows = (
        deduplicated
        if existing is None
        else anti_join_unique(deduplicated, existing, keys)
    )
    return new_rows.union(incoming.where(~all_not_null(keys)))
