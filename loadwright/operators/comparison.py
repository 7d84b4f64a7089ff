"""Read-only comparisons of a source and its target: upsert previews and post-load reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from loadwright.functions.columns import (
    all_not_null,
    any_not_null,
    column,
    columns,
    quoted,
)
from loadwright.operators.keys import latest_per_key, key_join_condition


def preview_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the upsert action for each source row: skip, superseded, insert, unchanged or update.

    ``sequence_col`` holds the source rows' unique arrival order; all other source columns are compared.
    ``keys`` must be unique in ``target``. Updates include the names of the changed columns.
    """
    compare_cols = sorted(name for name in source.columns if name != sequence_col)
    diff_exprs = [
        when(expr(f"new.{quoted(name)} IS DISTINCT FROM old.{quoted(name)}"), name)
        for name in compare_cols
    ]
    diff_df = (
        latest_per_key(source.where(all_not_null(keys)), keys, sequence_col)
        .alias("new")
        .join(target.alias("old"), key_join_condition(keys, "new", "old"), "left")
        .select(
            column(sequence_col, "new"),
            isnotnull(column(keys[0], "old")).alias("_stored"),
            concat_ws(",", *diff_exprs).alias("_changed"),
        )
    )
    action = (
        when(~any_not_null(compare_cols), "skip")
        .when(~all_not_null(keys), "insert")
        .when(expr("_stored IS NULL"), "superseded")
        .when(expr("NOT _stored"), "insert")
        .when(expr("_changed = ''"), "unchanged")
        .otherwise("update")
    )
    # Join back on the unique sequence column rather than the key to avoid skew from hot keys.
    return (
        source.join(diff_df, sequence_col, "left")
        .withColumn("action", action)
        .withColumn("changed_columns", expr("if(action = 'update', _changed, NULL)"))
        .select(*columns([sequence_col, *keys]), "action", "changed_columns")
    )


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key that is missing, extra, changed or duplicated (``doubled``) in the target.

    Only the source's columns are compared, and duplicate source rows count once. Both sides are unioned
    and aggregated in one pass: a key's rows are identical if and only if their min equals their max.
    """
    key_names = {key.lower() for key in keys}
    value_struct = struct(
        *columns(name for name in source.columns if name.lower() not in key_names)
    )
    combined_df = source.withColumn("_in_target", lit(False)).union(
        target.select(*columns(source.columns), lit(True))
    )
    finding_sql = """
        CASE WHEN target_rows = 0 THEN 'missing'
             WHEN target_rows = _rows THEN 'extra'
             WHEN _differs THEN 'changed'
             WHEN target_rows > 1 THEN 'doubled' END AS finding
    """
    return (
        combined_df.withColumn("_content", value_struct)
        .groupBy(*columns(keys))
        .agg(
            count("*").alias("_rows"),
            count_if("_in_target").alias("target_rows"),
            (F.min("_content") != F.max("_content")).alias("_differs"),
        )
        .select(*columns(keys), expr(finding_sql), "target_rows")
        .where("finding IS NOT NULL")
    )
