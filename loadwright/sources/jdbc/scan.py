"""Read a query's result from a database in parallel over multiple JDBC connections.

Spark's built-in JDBC partitioning splits a column's range into equal strides, which puts nearly all
rows in one partition when the data is skewed. Instead, the database computes a fine-grained histogram,
which requires no sort, and adjacent bins are merged into evenly sized partitions.

Numeric, date and timestamp split columns are preferred. Text is the fallback because collation
varies by database: that can unbalance the partitions, but never drops or duplicates a row.
"""

import logging
import string
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate, batched, pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadwright.sources.jdbc.connection import JdbcConnection
from loadwright.sources.sql_text import strip_terminator
from loadwright.sources.store import Split, resolve_column_names

_logger = logging.getLogger(__name__)

_MAX_SPLIT_COLUMNS = 3
# Approximate bins added per histogram pass. Another pass runs only while a bin exceeds the target partition size.
_NEW_BINS_PER_PASS = 128
_MAX_HISTOGRAM_PASSES = 8

# Database text types that support comparison. Spark also reads CLOB, JSON and similar types as strings.
_COMPARABLE_TEXT_TYPES = {
    "char",
    "nchar",
    "bpchar",
    "varchar",
    "nvarchar",
    "varchar2",
    "nvarchar2",
    "text",
}
# An interpolated text boundary is the range's common prefix plus _BOUNDARY_LENGTH characters from this alphabet.
_BOUNDARY_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BOUNDARY_LENGTH = 3
_MAX_LITERAL_LENGTH = 200

type Value = int | Decimal | date | datetime | str
# A bin or partition boundary: an inclusive upper bound on the leading split columns, with nulls sorted last.
type Cut = tuple[Value | None, ...]
type Reader = Callable[[str], Value]


def scan(connection: JdbcConnection, sql: str, split: Split | None = None) -> DataFrame:
    """Read a query into a DataFrame, keeping the column names and types reported by the database."""
    profile = connection.profile
    reader = connection.spark.read
    sql = strip_terminator(sql)
    subquery = f"({sql}\n) fetched"
    unpartitioned_df = reader.jdbc(
        profile.url, subquery, properties=profile.spark_options
    )
    if split is None or split.pieces == 1:
        return unpartitioned_df
    if not (split_columns := _select_split_columns(unpartitioned_df.schema, split)):
        _logger.warning(
            "reading from %s over one connection: no column to split by", profile.name
        )
        return unpartitioned_df
    columns = list(map(connection.quote, split_columns))
    boundaries = _find_balanced_boundaries(
        connection, sql, columns, list(split_columns.values()), split.pieces
    )
    return reader.jdbc(
        profile.url,
        subquery,
        predicates=build_partition_predicates(columns, boundaries),
        properties=profile.spark_options,
    )


def build_partition_predicates(
    columns: Sequence[str], boundaries: Sequence[Cut]
) -> list[str]:
    """Build one SQL predicate per partition. Every row, including rows with nulls, matches exactly one."""
    if any(isinstance(value, str) for boundary in boundaries for value in boundary):
        # Range predicates would overlap if the database's collation ordered these boundaries differently.
        bin_expr = _bin_index_expr(columns, boundaries)
        return [f"{bin_expr} = {index}" for index in range(len(boundaries) + 1)]
    upper_bounds = [
        "1 = 0",
        *(_upper_bound_predicate(columns, boundary) for boundary in boundaries),
        "1 = 1",
    ]
    return [f"NOT ({lower}) AND ({upper})" for lower, upper in pairwise(upper_bounds)]


def sql_literal(value: Value) -> str:
    """Format a value as a SQL literal that is portable across JDBC databases."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, date):
        return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
    return f"{Decimal(value):f}"


def _select_split_columns(schema: StructType, split: Split) -> dict[str, Reader]:
    """Map split columns to parsers, preferring exact numeric and temporal types, which all databases sort alike."""
    candidates = split.columns
    if not split.is_fixed:
        candidates = [
            name for name in candidates if name.lower() in map(str.lower, schema.names)
        ] + schema.names
    parsers = (
        (IntegralType, int),
        (DecimalType, Decimal),
        (DateType, date.fromisoformat),
        (
            TimestampNTZType,
            lambda text: datetime.fromisoformat(text).replace(tzinfo=None),
        ),
    )
    fields = [schema[name] for name in resolve_column_names(schema, candidates)]
    exact_columns = {
        field.name: parse
        for field in fields
        for dtype, parse in parsers
        if isinstance(field.dataType, dtype)
    }
    text_columns = {field.name: str for field in fields if _is_comparable_text(field)}
    return dict(list((exact_columns or text_columns).items())[:_MAX_SPLIT_COLUMNS])


def _is_comparable_text(field: StructField) -> bool:
    return field.metadata.get("jdbcClientType", "").lower() in _COMPARABLE_TEXT_TYPES


def _find_balanced_boundaries(
    connection: JdbcConnection,
    sql: str,
    columns: Sequence[str],
    parsers: Sequence[Reader],
    num_partitions: int,
) -> list[Cut]:
    """Find balanced partition boundaries by iteratively refining a histogram.

    The first pass uses a single bin to get the value range. Two passes are enough unless there is a hot key.
    """
    aggregates = ", ".join(
        f"COUNT({name}), MIN({name}), MAX({name})" for name in columns
    )
    boundaries, new_boundaries = [], set()
    for _ in range(_MAX_HISTOGRAM_PASSES):
        boundaries = _sort_boundaries({*boundaries, *new_boundaries})
        binned_sql = f"SELECT {_bin_index_expr(columns, boundaries)} AS load_cell, {', '.join(columns)} FROM ({sql}\n) src"
        rows = connection.fetch(
            f"SELECT load_cell, COUNT(*), {aggregates} FROM ({binned_sql}) placed GROUP BY load_cell"
        )
        bins = sorted((int(index), int(count), stats) for index, count, *stats in rows)
        # Drop the upper boundaries of empty bins.
        boundaries = [boundaries[index] for index, _, _ in bins[:-1]]
        *cumulative_counts, total = (
            accumulate(count for _, count, _ in bins) if bins else [0]
        )
        oversized_bins = [
            (count, stats) for _, count, stats in bins if count * num_partitions > total
        ]
        new_boundaries = {
            boundary
            for count, stats in oversized_bins
            for boundary in _split_bin(count, total, stats, parsers)
        }
        if not new_boundaries:
            break
    # Snap each target quantile to the nearest bin boundary.
    midpoints = [(low + high) / 2 for low, high in pairwise(cumulative_counts)]
    return _sort_boundaries(
        {
            boundaries[bisect_left(midpoints, total * i / num_partitions)]
            for i in range(1, num_partitions)
            if boundaries
        }
    )


def _split_bin(
    count: int, total: int, stats: Sequence[str | None], parsers: Sequence[Reader]
) -> Iterator[Cut]:
    """Yield evenly spaced boundaries that split a bin on its first non-constant column."""
    prefix, steps = (), max(2, _NEW_BINS_PER_PASS * count // total)
    # Leave the bin unsplit if a value, such as infinity, can't be parsed.
    with suppress(ValueError, ArithmeticError):
        for parse, (non_null_count, *min_max) in zip(
            parsers, batched(stats, 3), strict=True
        ):
            low, high = (text and parse(text) for text in min_max)
            if low != high or 0 < int(non_null_count) < count:
                yield from filter(
                    _is_portable,
                    ((*prefix, value) for value in _interpolate(low, high, steps)),
                )
                return
            prefix += (low,)


def _interpolate(low: Value, high: Value, steps: int) -> list[Value]:
    """Return evenly spaced values from ``low`` to ``high``.

    Strings are interpolated by encoding the characters after their common prefix as integers.
    """
    if not isinstance(low, str):
        return [low + (high - low) * step // steps for step in range(steps + 1)]
    prefix = commonprefix([low, high])
    base = len(_BOUNDARY_ALPHABET)
    weights = [base**exponent for exponent in reversed(range(_BOUNDARY_LENGTH))]

    def encode(text: str) -> int:
        digits = (
            min(bisect_left(_BOUNDARY_ALPHABET, character), base - 1)
            for character in text[len(prefix) :]
        )
        return sum(weight * digit for weight, digit in zip(weights, digits))

    def decode(number: int) -> str:
        return prefix + "".join(
            _BOUNDARY_ALPHABET[number // weight % base] for weight in weights
        )

    return [low, *map(decode, _interpolate(encode(low), encode(high), steps)), high]


def _is_portable(cut: Cut) -> bool:
    """Check that a boundary's literals are portable. Some databases use backslash escapes or reject long strings."""
    strings = (value for value in cut if isinstance(value, str))
    return all(
        len(text) <= _MAX_LITERAL_LENGTH and text.isprintable() and "\\" not in text
        for text in strings
    )


def _sort_boundaries(boundaries: Iterable[Cut]) -> list[Cut]:
    return sorted(
        boundaries,
        key=lambda cut: [
            *((1,) if value is None else (0, value) for value in cut),
            (2,),
        ],
    )


def _bin_index_expr(
    columns: Sequence[str], boundaries: Sequence[Cut], offset: int = 0
) -> str:
    """Build a SQL expression that finds a row's bin index by binary search over the boundaries."""
    if not boundaries:
        return str(offset)
    middle = len(boundaries) // 2
    left_expr = _bin_index_expr(columns, boundaries[:middle], offset)
    right_expr = _bin_index_expr(columns, boundaries[middle + 1 :], offset + middle + 1)
    return f"CASE WHEN {_upper_bound_predicate(columns, boundaries[middle])} THEN {left_expr} ELSE {right_expr} END"


def _upper_bound_predicate(columns: Sequence[str], cut: Cut) -> str:
    """Build an inclusive upper-bound predicate. It is null-safe, so its negation matches all remaining rows."""
    if not cut:
        return "1 = 1"
    name = columns[0]
    value = cut[0]
    tiebreaker = _upper_bound_predicate(columns[1:], cut[1:])
    if value is None:
        return f"{name} IS NOT NULL OR ({tiebreaker})"
    bound = f"{name} IS NOT NULL AND {name} <= {sql_literal(value)}"
    return (
        f"{bound} AND ({name} < {sql_literal(value)} OR ({tiebreaker}))"
        if cut[1:]
        else bound
    )
