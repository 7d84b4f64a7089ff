"""Window functions for skewed keys that have too many rows for a single task.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module first range-partitions
the rows by (key, order) into evenly sized chunks, so a hot key spans as many chunks as needed,
regardless of how its rows are distributed. Windows are then evaluated within each chunk, and a small
carry-over table propagates state between chunks.

Only keys that cross a chunk boundary need carry-over state. The table therefore has at most two
rows per chunk for any input, and is safe to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from loadwright.functions.columns import any_not_null, columns
from loadwright.scratch import Scratch

_CHUNK_COLUMN = "_chunk"


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each key. Null is treated as a regular key value and sorts first."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], scratch: Scratch
    ) -> Self:
        """Range-partition ``df`` into chunks. ``order`` must be unique within a key, since ties share a chunk.

        Range boundaries are based on sampling, so the chunks are materialized once to keep them
        stable across later reads and task retries.
        """
        chunked = df.repartitionByRange(*columns([*keys, *order]))
        return cls(
            scratch.keep(chunked.withColumn(_CHUNK_COLUMN, spark_partition_id())).rows,
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.chunked.drop(_CHUNK_COLUMN)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows by ``condition``."""
        return replace(self, chunked=self.chunked.where(condition))

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous non-null ``value`` within the key (``lag`` ignoring nulls)."""
        return self.with_previous_values({name: value})

    def with_previous_values(self, values: Mapping[str, Column]) -> Self:
        """Apply ``with_previous`` to several values in one pass."""
        return self._with_nearest(values, backwards=True)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the next non-null ``value`` within the key (``lead`` ignoring nulls)."""
        return self._with_nearest({name: value}, backwards=False)

    def with_position(self, name: str, count_name: str) -> Self:
        """Add the 1-based row number within the key and the key's total row count."""
        key_window = Window.partitionBy("_key")
        carryover = (
            self._per_chunk(_own=count("*"))
            .withColumn(
                "_before",
                F.sum("_own").over(key_window.orderBy("_of_chunk")) - col("_own"),
            )
            .withColumn("_size", F.sum("_own").over(key_window))
            .where("_size > _own")
        )
        chunk_window = Window.partitionBy(_CHUNK_COLUMN, *columns(self.keys)).orderBy(
            *columns(self.order)
        )
        unbounded_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._with_columns(
            carryover,
            {
                name: coalesce("_before", lit(0)) + row_number().over(chunk_window),
                count_name: coalesce("_size", count("*").over(unbounded_window)),
            },
        )

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the cumulative sum of ``value`` within the key, including the current row. ``value`` must not be null."""
        key_window = (
            Window.partitionBy("_key")
            .orderBy("_of_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = self._per_chunk(_own=F.sum(value)).withColumn(
            "_before", F.sum("_own").over(key_window)
        )
        chunk_window = (
            Window.partitionBy(_CHUNK_COLUMN, *columns(self.keys))
            .orderBy(*columns(self.order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total = coalesce("_before", lit(0)) + F.sum(value).over(chunk_window)
        return self._with_columns(carryover.where("_before IS NOT NULL"), {name: total})

    def _with_nearest(self, values: Mapping[str, Column], backwards: bool) -> Self:
        direction, boundary_agg = (asc, max_by) if backwards else (desc, min_by)
        preceding_frame = (Window.unboundedPreceding, -1)
        key_window = (
            Window.partitionBy("_key")
            .orderBy(direction("_of_chunk"))
            .rowsBetween(*preceding_frame)
        )
        boundary_values = {
            f"_carried_{index}": boundary_agg(
                value, when(isnotnull(value), struct(*columns(self.order)))
            )
            for index, value in enumerate(values.values())
        }
        carryover = (
            self._per_chunk(**boundary_values)
            .withColumns(
                {
                    name: last(name, ignorenulls=True).over(key_window)
                    for name in boundary_values
                }
            )
            .where(any_not_null(boundary_values))
        )
        chunk_window = (
            Window.partitionBy(_CHUNK_COLUMN, *columns(self.keys))
            .orderBy(*map(direction, columns(self.order)))
            .rowsBetween(*preceding_frame)
        )
        nearest = {
            name: coalesce(
                last(value, ignorenulls=True).over(chunk_window), carryover_col
            )
            for (name, value), carryover_col in zip(values.items(), boundary_values)
        }
        return self._with_columns(carryover, nearest)

    def _per_chunk(self, **aggregates: Column) -> DataFrame:
        return (
            self.chunked.groupBy(_CHUNK_COLUMN, *columns(self.keys))
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(
                col(_CHUNK_COLUMN).alias("_of_chunk"),
                struct(*columns(self.keys)).alias("_key"),
                *aggregates,
            )
        )

    def _with_columns(self, carryover: DataFrame, new_cols: dict[str, Column]) -> Self:
        join_condition = expr(f"{_CHUNK_COLUMN} = _of_chunk") & (
            struct(*columns(self.keys)) == col("_key")
        )
        joined = self.chunked.join(broadcast(carryover), join_condition, "left")
        return replace(
            self, chunked=joined.withColumns(new_cols).drop(*carryover.columns)
        )
