"""The four types that a field map can declare, and strict parsers for them.

Spark's casts are far more permissive ('1e3', 'NaN', '12d', '2025-1-3'), which would let typos reach
a target table. Each type has a parser for scalar values (spec parameters) and one for columns.
"""

import re
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    instr,
    lit,
    regexp_count,
    replace,
    rlike,
    substr,
    trim,
    when,
)

from loadwright.errors import SpecError

# Mapping from declared type to Spark type.
SPARK_TYPES = {"TEXT": "string", "INTEGER": "int", "NUMERIC": "double", "DATE": "date"}
# Date pattern tokens. Each matches one digit per letter.
DATE_PARTS = ("YYYY", "MM", "DD")

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMERIC_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

type Value = str | int | Decimal | date


def spark_type(declared_type: str) -> str:
    """Return the Spark type for a declared type, or raise ``SpecError`` if it is unknown."""
    if declared_type not in SPARK_TYPES:
        raise SpecError(
            f"unknown type {declared_type!r}; expected one of {', '.join(SPARK_TYPES)}"
        )
    return SPARK_TYPES[declared_type]


def parse_value(text: str, declared_type: str, date_pattern: str | None) -> Value:
    """Parse a string as the declared type. Integers must fit in 64 bits."""
    spark_type(declared_type)
    trimmed = text.strip(" ")
    if declared_type == "TEXT":
        return text
    if (
        declared_type == "INTEGER"
        and re.fullmatch(_INTEGER_PATTERN, trimmed)
        and -(2**63) <= Decimal(trimmed) < 2**63
    ):
        return int(Decimal(trimmed))
    if declared_type == "NUMERIC" and re.fullmatch(_NUMERIC_PATTERN, trimmed):
        return Decimal(trimmed)
    if declared_type == "DATE" and (
        parsed_date := _parse_date(trimmed, date_pattern or "")
    ):
        return parsed_date
    expected = (
        f"DATE with format {date_pattern!r}"
        if declared_type == "DATE"
        else declared_type
    )
    raise SpecError(f"{text!r} can't be read as {expected}")


def _parse_date(text: str, pattern: str) -> date | None:
    if any(pattern.count(part) != 1 for part in DATE_PARTS):
        return None
    date_regex = re.sub(
        "|".join(DATE_PARTS),
        lambda m: f"(?P<{m[0]}>[0-9]{{{len(m[0])}}})",
        re.escape(pattern),
    )
    if not (date_match := re.fullmatch(date_regex, text)):
        return None
    try:
        return date(*(int(date_match[part]) for part in DATE_PARTS))
    except ValueError:
        return None


def parse_column(
    text: Column, declared_type: str, date_pattern: Column, integer_type: str = "int"
) -> Column:
    """Parse a string column as the declared type, returning null for invalid values.

    TEXT is returned unchanged; for other types, surrounding spaces are trimmed first.
    """
    spark_type(declared_type)
    match declared_type:
        case "INTEGER":
            return _cast_if_matches(trim(text), _INTEGER_PATTERN, integer_type)
        case "NUMERIC":
            return _cast_if_matches(trim(text), _NUMERIC_PATTERN, "double")
        case "DATE":
            return _parse_date_column(trim(text), date_pattern)
    return text


def _cast_if_matches(text: Column, regex: str, data_type: str) -> Column:
    return when(rlike(text, lit(rf"\A{regex}\z")), text).try_cast(data_type)


def _parse_date_column(text: Column, pattern: Column) -> Column:
    """Parse a date by token position. Substituting the extracted digits into the pattern must reproduce the text."""
    digits = []
    reconstructed = pattern
    part_counts = []
    for part in DATE_PARTS:
        digits.append(substr(text, instr(pattern, part), lit(len(part))))
        reconstructed = replace(reconstructed, lit(part), digits[-1])
        part_counts.append(regexp_count(pattern, lit(part)))
    matches_pattern = (reconstructed == text) & (
        array(*part_counts) == lit([1] * len(DATE_PARTS))
    )
    return when(
        matches_pattern,
        _cast_if_matches(concat_ws("-", *digits), _ISO_DATE_PATTERN, "date"),
    )
