"""Helpers for building column expressions, including for column names that come from specs and databases."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Format ``text`` as a Spark SQL literal, for command clauses that don't accept column expressions."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def column(name: str, table_alias: str | None = None) -> Column:
    """Return the column called ``name``, qualified by ``table_alias`` if given."""
    return col(f"{table_alias}.{quoted(name)}" if table_alias else quoted(name))


def columns(names: Iterable[str], table_alias: str | None = None) -> list[Column]:
    """Return a column for each name, qualified by ``table_alias`` if given."""
    return [column(name, table_alias) for name in names]


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it differs from all ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate = f"_{candidate}"
    return candidate


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return all_of(value.isNotNull() for value in columns(names))


def any_not_null(names: Iterable[str]) -> Column:
    """Return whether any of the named columns is non-null. Unlike ``dropna``, this treats NaN as non-null."""
    return any_of(value.isNotNull() for value in columns(names))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive column in a generator to block predicate pushdown, so later filters don't recompute it."""
    return explode(array(value))
