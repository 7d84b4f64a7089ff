"""Mappings from source columns or expressions to target columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from loadwright.errors import SpecError
from loadwright.functions.declared_types import Value, parse_value
from loadwright.operators.spec_grammar import DATE_FORMAT_PARAMETER


@dataclass(frozen=True)
class Field:
    """The mapping for one target column. ``source`` is a column name or any SQL expression over the source."""

    source: str
    target: str
    type: str = "TEXT"
    auto_increment: bool = False
    key: bool = False


class KeyCondition(NamedTuple):
    """The equality predicate ``column = value``. Nulls never match."""

    column: str
    value: Value


@dataclass(frozen=True)
class FieldMap:
    """An ordered list of field mappings.

    A map *projects* if any field's source differs from its target, ignoring case. It then selects only the
    listed fields, excluding auto-increment ones. Otherwise all source columns pass through unchanged.
    """

    fields: Sequence[Field] = ()

    @property
    def projects(self) -> bool:
        """Whether the map renames or derives any column."""
        return any(
            field.source.lower() != field.target.lower() for field in self.fields
        )

    @property
    def loaded(self) -> list[Field]:
        """The fields loaded from the source, i.e. all but the auto-increment fields."""
        return [field for field in self.fields if not field.auto_increment]

    @property
    def keys(self) -> list[str]:
        """The target key columns used to match incoming rows, excluding auto-increment columns."""
        return [field.target for field in self.loaded if field.key]

    def keyed_by(self, *key_cols: str) -> "FieldMap":
        """Return a copy of the map with exactly these target columns as its key."""
        if unknown_cols := set(key_cols) - {field.target for field in self.fields}:
            raise SpecError(
                f"the field map has no target column {', '.join(sorted(unknown_cols))}"
            )
        return FieldMap(
            [replace(field, key=field.target in key_cols) for field in self.fields]
        )

    def select_list(self) -> list[str]:
        """Return the SQL expressions to select from a source aliased ``src``."""
        if not self.projects:
            return ["src.*"]
        if not self.loaded:
            raise SpecError(
                "the field map renames columns, but all its fields are auto-increment"
            )
        return [f"{field.source} AS {field.target}" for field in self.loaded]

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the map to a batch or streaming DataFrame. Values are not cast to the declared types."""
        return df.alias("src").selectExpr(*self.select_list())

    def wrap(self, query: str, *extra_exprs: str) -> str:
        """Wrap a query in the map's projection, so that the source evaluates the expressions in its own SQL dialect."""
        if not self.projects and not extra_exprs:
            return query
        return f"SELECT {', '.join([*self.select_list(), *extra_exprs])} FROM ({query}\n) src"

    def delete_conditions(self, parameters: Mapping[str, str]) -> list[KeyCondition]:
        """Build a condition for each key field that has a parameter, parsing the value as the field's type.

        Raises ``SpecError`` if there are none, since an unconditional delete would empty the table.
        """
        date_format = parameters.get(DATE_FORMAT_PARAMETER)
        conditions = [
            KeyCondition(
                field.target,
                parse_value(parameters[field.target], field.type, date_format),
            )
            for field in self.fields
            if field.key and field.target in parameters
        ]
        if not conditions:
            raise SpecError(
                "no key field has a parameter, so there is no condition to delete by"
            )
        return conditions
