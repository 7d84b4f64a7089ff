"""Interfaces and shared helpers for load sources and targets, implemented by ``Lake`` and ``Database``."""

import hashlib
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.types import NullType, StringType, StructType

from loadwright.errors import TableError
from loadwright.folders import ManagedFolder
from loadwright.functions.columns import column
from loadwright.operators.field_map import KeyCondition
from loadwright.operators.merge import ARRIVAL_ORDER_COLUMN
from loadwright.scratch import write_with_metrics

# The value Spark uses in directory names for null or empty partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Split:
    """Settings for reading a query in ``pieces`` partitions of roughly equal size, split on ``columns``.

    Later columns subdivide rows that tie on earlier ones, such as those of a hot key. Unless ``is_fixed``
    is set, columns missing from the result are skipped and the result's remaining columns are used next.
    """

    columns: Sequence[str]
    pieces: int
    is_fixed: bool = True


@dataclass(frozen=True)
class Extract:
    """Source rows materialized once as Parquet, so the row count matches the data that is loaded."""

    rows: DataFrame
    count: int
    folder: ManagedFolder

    @classmethod
    def fetch(
        cls,
        df: DataFrame,
        target_schema: StructType | None,
        folder: ManagedFolder,
        partitioned_by: Sequence[str] = (),
    ) -> Self:
        """Materialize ``df`` in ``folder`` using the target's column name casing, types and partitioning."""
        df = conform_to_schema(df, target_schema)
        missing_fields = (
            [field for field in target_schema if field.name not in df.columns]
            if partitioned_by
            else []
        )
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        rebalanced_df = rebalance_by_partition(
            validate_partition_values(df.withColumns(null_columns), partitioned_by),
            partitioned_by,
        )
        write_result = write_with_metrics(rebalanced_df, folder.path, partitioned_by)
        return cls(
            write_result.rows.drop(*null_columns), write_result.row_count, folder
        )

    @property
    def listed(self) -> list[str]:
        """The columns to write to the target."""
        return [name for name in self.rows.columns if name != ARRIVAL_ORDER_COLUMN]

    def require_columns_in(self, target_schema: StructType, table: str) -> None:
        """Raise ``TableError`` if the extract has columns that are not in the target schema."""
        if unknown_columns := [
            name for name in self.listed if name not in target_schema.names
        ]:
            raise TableError(
                f"table {table} has no column {', '.join(unknown_columns)}"
            )


def conform_to_schema(df: DataFrame, target_schema: StructType | None) -> DataFrame:
    """Match column name casing and types to ``target_schema``. ``NullType`` columns are cast to string."""
    target_fields = {field.name.lower(): field for field in target_schema or ()}
    names, casts = [], {}
    for field in df.schema:
        target_field = target_fields.get(field.name.lower(), field)
        names.append(target_field.name)
        if isinstance(target_field.dataType, NullType):
            casts[target_field.name] = column(target_field.name).cast("string")
        elif target_field.dataType != field.dataType:
            casts[target_field.name] = column(target_field.name).cast(
                target_field.dataType
            )
    return df.toDF(*names).withColumns(casts)


def rebalance_by_partition(df: DataFrame, partitioned_by: Sequence[str]) -> DataFrame:
    """Rebalance to write few files per partition, while still splitting skewed partitions across tasks."""
    return df.hint("rebalance", *partitioned_by) if partitioned_by else df


def validate_partition_values(
    df: DataFrame, partitioned_by: Sequence[str]
) -> DataFrame:
    """Make a write fail on partition values that would be read back as null, such as empty strings."""

    def validate_column(name: str) -> Column:
        error_expr = raise_error(
            f"the partition column {name} can't hold empty text or {NULL_PARTITION}"
        )
        return when(column(name).isin("", NULL_PARTITION), error_expr).otherwise(
            column(name)
        )

    partition_columns = resolve_column_names(df.schema, partitioned_by)
    string_columns = [
        name
        for name in partition_columns
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: validate_column(name) for name in string_columns})


def resolve_column_names(schema: StructType, names: Sequence[str]) -> list[str]:
    """Resolve ``names`` case-insensitively to the schema's column names."""
    name_lookup = {name.lower(): name for name in schema.names}
    if unknown_columns := [name for name in names if name.lower() not in name_lookup]:
        raise TableError(
            f"no column {', '.join(unknown_columns)} among {', '.join(schema.names)}"
        )
    return [name_lookup[name.lower()] for name in names]


def make_idempotency_key(*parts: object) -> str:
    """Return the ``Store.once`` idempotency key for the operation identified by ``parts``."""
    return hashlib.sha256("/".join(map(str, parts)).encode()).hexdigest()


class Table(Protocol):
    """A table opened for a single load. ``schema`` is None if the table does not exist.

    Every write first creates the table if needed. Columns are matched by name, and those missing
    from the extract are null in new rows. Writes that delete by key return the deleted row count.
    """

    schema: StructType | None

    def read_keys(
        self, keys: Sequence[str], near: DataFrame | None = None
    ) -> DataFrame:
        """Read the key columns in parallel. If ``near`` is given, rows that share no key with it may be skipped."""

    def greatest(self, name: str) -> str | None:
        """Return the column's maximum as a string, or None if it has no non-null values."""

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""

    def fetch(self, rows: DataFrame) -> AbstractContextManager[Extract]:
        """Stage ``rows`` for one of the write methods below, without modifying the table."""

    def append(self, extract: Extract) -> None:
        """Append the extract's rows."""

    def overwrite(self, extract: Extract) -> None:
        """Replace all existing rows with the extract, preserving the table definition."""

    def replace(self, extract: Extract, conditions: Sequence[KeyCondition]) -> int:
        """Delete the existing rows that match all conditions and insert the extract."""

    def replace_slices(self, extract: Extract, keys: Sequence[str]) -> int:
        """Delete the existing rows whose key appears in the extract and insert the extract."""

    def upsert(
        self, extract: Extract, keys: Sequence[str], version_column: str | None = None
    ) -> None:
        """Update rows with matching keys and insert the rest, ordered by ``ARRIVAL_ORDER_COLUMN``."""

    def compact(self, near: DataFrame | None = None) -> None:
        """Compact small files across the table, or at least in the partitions present in ``near``."""


class Store(Protocol):
    """A set of named tables."""

    def query(self, sql: str, split: Split | None = None) -> DataFrame:
        """Return the result of a SELECT in the store's own dialect."""

    def execute(self, statement: str) -> None:
        """Run a statement in the store's own dialect."""

    def execute_leading(self, statements: Sequence[str]) -> int:
        """Run the first statement, batching subsequent ones with it when cheaper. Return the number executed."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""

    def table(self, name: str) -> Table:
        """Open a table for a single load. The table does not have to exist yet."""

    def once[T](self, idempotency_key: str, action: Callable[[Self], T]) -> T:
        """Run ``action`` unless it already committed under ``idempotency_key``. Return the new or recorded result.

        The action receives the store on which to run one load or statement. Its result must be JSON-serializable.
        """

    def close(self) -> None:
        """Release any open connection. The store reconnects on next use."""
