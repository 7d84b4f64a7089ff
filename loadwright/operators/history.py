"""Build validity periods from a change extract (slowly changing dimension, SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

from loadwright.functions.columns import all_not_null, column, columns
from loadwright.operators.ordered import OrderedRows
from loadwright.scratch import Scratch


def build_validity_periods(
    changes: DataFrame,
    keys: Sequence[str],
    changed_at_col: str,
    sequence_col: str,
    tracked_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Return one row per period in which a key's ``tracked_cols`` were unchanged.

    Rows with a null key or timestamp are dropped. If a key has several rows with the same timestamp,
    the one with the highest ``sequence_col`` is used. Each period runs from ``valid_from`` to the
    start of the next, and the last one is marked as current.
    """
    states = (
        changes.where(all_not_null([*keys, changed_at_col]))
        .groupBy(*columns(keys), column(changed_at_col).alias("valid_from"))
        .agg(
            max_by(struct(*columns(tracked_cols)), column(sequence_col)).alias("_state")
        )
    )
    periods = (
        OrderedRows.of(states, keys, ["valid_from"], scratch)
        .with_previous("_state_before", col("_state"))
        .where("_state IS DISTINCT FROM _state_before")
        .with_next("valid_to", col("valid_from"))
    )
    return periods.rows.select(
        *columns(keys),
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "_state.*"
    )
