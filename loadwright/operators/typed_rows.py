"""Cast a text extract to the types declared in its field map and report every invalid value."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadwright.functions.columns import columns, quoted
from loadwright.functions.declared_types import parse_column, spark_type
from loadwright.operators.field_map import FieldMap


class TypedRows(NamedTuple):
    """Source rows split into ``typed`` and ``rejected``, with one row in ``faults`` per invalid value."""

    typed: DataFrame
    rejected: DataFrame
    faults: DataFrame


def declared_schema(field_map: FieldMap) -> StructType:
    """The target columns that a field map declares, without the auto-increment ones."""
    return StructType.fromDDL(
        ", ".join(f"{quoted(f.target)} {spark_type(f.type)}" for f in field_map.loaded)
    )


def cast_to_declared_types(
    df: DataFrame, field_map: FieldMap, date_format: str, carry: list[str]
) -> TypedRows:
    """Cast each loaded field to its declared type.

    Null or blank text becomes null and is not an error. The ``carry`` columns identify a row and are
    passed through unchanged to ``typed`` and ``faults``; ``rejected`` holds complete source rows.
    """
    for field in field_map.fields:
        spark_type(field.type)

    raw_exprs, parsed_exprs, errors = {}, {}, []
    for index, field in enumerate(field_map.loaded):
        raw_col, parsed_col = f"_text_{index}", f"_value_{index}"
        raw_exprs[raw_col] = expr(f"CAST(({field.source}) AS string)")
        parsed_exprs[parsed_col] = parse_column(
            col(raw_col), field.type, lit(date_format)
        )
        error = struct(
            lit(field.source).alias("column_name"),
            lit(field.type).alias("declared_type"),
            expr(f"{raw_col} AS raw_value"),
        )
        errors.append(
            when(expr(f"{parsed_col} IS NULL AND trim({raw_col}) != ''"), error)
        )

    validated = (
        df.withColumns(raw_exprs)
        .withColumns(parsed_exprs)
        .withColumn("_faults", array(*errors))
    )
    is_valid = isnull(coalesce(*errors))
    target_cols = [
        col(parsed_col).alias(field.target)
        for parsed_col, field in zip(parsed_exprs, field_map.loaded, strict=True)
    ]
    schema = StructType(
        [*df.select(*columns(carry)).schema, *declared_schema(field_map)]
    )
    return TypedRows(
        typed=validated.where(is_valid)
        .select(*columns(carry), *target_cols)
        .to(schema),
        rejected=validated.where(~is_valid).select(*columns(df.columns)),
        faults=validated.select(*columns(carry), inline("_faults")).where(
            "column_name IS NOT NULL"
        ),
    )
