"""A single load: map the source columns, fetch the rows once, and write them to a table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, struct

from loadwright.errors import SpecError
from loadwright.functions.columns import column
from loadwright.operators.field_map import FieldMap
from loadwright.operators.keys import find_new_rows
from loadwright.operators.merge import ARRIVAL_ORDER_COLUMN
from loadwright.sources.sql_text import strip_terminator
from loadwright.sources.store import Extract, Split, Store, Table, conform_to_schema

type Note = Callable[..., None]

_CHANGE_DAY_COLUMN = "load_change_day"


class Mode(StrEnum):
    """Write mode, which determines how a load treats existing rows in the target."""

    APPEND = "append"
    REPLACE = "replace"
    OVERWRITE = "overwrite"
    UPSERT = "upsert"
    REPLACE_SLICES = "replace-slices"
    INSERT_MISSING = "insert-missing"


class LoadCounts(NamedTuple):
    """The number of rows a load fetched and the number it deleted by key."""

    fetched: int
    deleted: int = 0


def _noop_log(kind: str, **details: object) -> None:
    pass


@dataclass(frozen=True)
class Load:
    """Defines how rows are loaded into ``table``. A load that fetches no rows is a no-op in every mode.

    * ``append`` adds the rows.
    * ``replace`` first deletes the rows whose key fields equal their ``parameters``.
    * ``overwrite`` first deletes all rows.
    * ``replace-slices`` first deletes the rows whose key matches a fetched row.
    * ``insert-missing`` fetches one row per key missing from the table, plus all rows with a null key column.
    * ``upsert`` updates rows with a matching key and inserts the rest. For duplicate keys the last row
      wins, ordered by the source expression ``order_by`` or otherwise by arrival. With a ``version``
      column the highest version wins, which may be that of the existing row.

    ``newer_than`` names the target's watermark column; only rows above its current maximum are fetched. Spark
    cannot skip Parquet data on a timestamp without time zone, so such a source should also have a matching date
    column, ideally as its partition column. Set ``change_day`` to that column to prune earlier days.
    """

    table: str
    mode: Mode = Mode.APPEND
    fields: FieldMap = field(default_factory=FieldMap)
    parameters: Mapping[str, str] = field(default_factory=dict)
    order_by: str | None = None
    version: str | None = None
    newer_than: str | None = None
    change_day: str | None = None

    def __post_init__(self) -> None:
        if (
            self.mode in (Mode.UPSERT, Mode.REPLACE_SLICES, Mode.INSERT_MISSING)
            and not self.fields.keys
        ):
            raise SpecError(f"mode {self.mode} needs at least one key field")
        if (self.order_by or self.version) and self.mode != Mode.UPSERT:
            raise SpecError(f"an order or a version makes no sense in mode {self.mode}")
        if self.change_day and not self.newer_than:
            raise SpecError(
                "a change day makes no sense without a column to be newer than"
            )

    def from_query(
        self,
        source: Store,
        query: str,
        target: Store,
        split: Split | None = None,
        note: Note = _noop_log,
    ) -> LoadCounts:
        """Load the result of a query. ``note`` is a logging callback like ``RunLog.note``, called for each phase."""
        note("build")
        # The field map may drop the split columns, so pass them through under temporary aliases.
        split_aliases = {
            f"load_split_{n}": name
            for n, name in enumerate(split.columns if split and split.is_fixed else ())
        }
        split_exprs = [f"{name} AS {alias}" for alias, name in split_aliases.items()]
        mapped_query = self.fields.wrap(
            strip_terminator(query), *self._helpers, *split_exprs
        )
        note("fetch")
        df = source.query(
            mapped_query,
            replace(split, columns=list(split_aliases)) if split_aliases else split,
        )
        return self._run(df.drop(*split_aliases), target, note)

    def from_rows(
        self, df: DataFrame, target: Store, note: Note = _noop_log
    ) -> LoadCounts:
        """Load a DataFrame, such as a file scan or a streaming micro-batch."""
        note("fetch")
        mapped_df = df.alias("src").selectExpr(
            *self.fields.select_list(), *self._helpers
        )
        return self._run(mapped_df, target, note)

    @property
    def _helpers(self) -> list[str]:
        """Select expressions for the helper columns the load needs in addition to the field map."""
        helper_exprs = {
            ARRIVAL_ORDER_COLUMN: self.order_by,
            _CHANGE_DAY_COLUMN: self.change_day,
        }
        return [
            f"{expression} AS {name}"
            for name, expression in helper_exprs.items()
            if expression
        ]

    def _run(self, df: DataFrame, target: Store, note: Note) -> LoadCounts:
        table = target.table(self.table)
        df = conform_to_schema(df, table.schema)
        if self.newer_than:
            df = self._beyond_mark(df, table)
        if self.mode == Mode.INSERT_MISSING:
            existing_keys = (
                None if table.schema is None else table.read_keys(self.fields.keys)
            )
            df = find_new_rows(df, existing_keys, self.fields.keys)
        if self.mode == Mode.UPSERT:
            df = self._in_arrival_order(df)
        with table.fetch(df) as extract:
            note("count", row_count=extract.count)
            if not extract.count:
                note("empty")
                return LoadCounts(0)
            note("load")
            return LoadCounts(extract.count, self._write(extract, table, note))

    def _beyond_mark(self, df: DataFrame, table: Table) -> DataFrame:
        """Filter to the rows above the target's high watermark.

        The watermark is a literal, so Spark pushes the predicate down to the database or, where possible, the scan.
        """
        watermark_col = column(self.newer_than)
        if (
            table.schema is None
            or (max_value := table.greatest(self.newer_than)) is None
        ):
            return df.where(watermark_col.isNotNull()).drop(_CHANGE_DAY_COLUMN)
        watermark = lit(max_value).cast(df.select(watermark_col).schema[0].dataType)
        if self.change_day:
            df = df.where(column(_CHANGE_DAY_COLUMN) >= watermark.cast("date"))
        return df.where(watermark_col > watermark).drop(_CHANGE_DAY_COLUMN)

    def _in_arrival_order(self, df: DataFrame) -> DataFrame:
        """Add a sort key of version, then ``order_by``, then arrival order.

        Auto-increment columns are dropped so that the target generates them.
        """
        order_cols = [column(self.version)] if self.version else []
        if self.order_by:
            order_cols.append(column(ARRIVAL_ORDER_COLUMN))
        auto_increment_cols = [
            field.target for field in self.fields.fields if field.auto_increment
        ]
        return df.withColumn(
            ARRIVAL_ORDER_COLUMN, struct(*order_cols, monotonically_increasing_id())
        ).drop(*auto_increment_cols)

    def _write(self, extract: Extract, table: Table, note: Note) -> int:
        match self.mode:
            case Mode.REPLACE:
                note("delete")
                return table.replace(
                    extract, self.fields.delete_conditions(self.parameters)
                )
            case Mode.REPLACE_SLICES:
                note("delete")
                return table.replace_slices(extract, self.fields.keys)
            case Mode.OVERWRITE:
                table.overwrite(extract)
            case Mode.UPSERT:
                table.upsert(extract, self.fields.keys, self.version)
            case _:
                table.append(extract)
        return 0
