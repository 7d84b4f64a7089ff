"""Salted joins and group aggregates for skewed keys.

Each row is assigned one of 64 salts, derived from columns that vary within its key. Lookup rows and
aggregates are replicated only for the salts in use, so a rare key costs no more than it would unsalted.
Adaptive query execution can split the salted partitions further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

_NUM_SALT_BUCKETS = 64


def salt(*columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic salt in [0, 64), so retried tasks partition their rows identically."""
    return pmod(xxhash64(*columns), lit(_NUM_SALT_BUCKETS)).cast("int")


def with_group_aggregates(
    df: DataFrame, key: str, salt_col: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function, without shuffling a whole key to one task.

    Rows with a null key are dropped. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("_salt", salt(salt_col))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    agg_df = salted_df.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_used"),
        sequence(F.min("_salt"), F.max("_salt")).alias("_salt"),
        *agg_exprs,
    )
    salted_agg_df = (
        agg_df.withColumn("_salt", explode("_salt"))
        .where("getbit(_used, _salt) = 1")
        .drop("_used")
    )
    return salted_df.join(salted_agg_df, [key, "_salt"]).drop("_salt")


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_col: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join on ``join_keys`` that may be skewed in ``df``. ``df`` is scanned twice."""
    salted_df = df.withColumn("_salt", salt(salt_col))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")
