"""Change stored rows: by a condition, or by matching them with incoming rows under the rules of ``keys``."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from loadwright.functions.columns import all_not_null, any_not_null, column, columns
from loadwright.operators.keys import (
    latest_per_key,
    anti_join_unique,
    key_join_condition,
    semi_join,
)

# The column that tells in which order an upsert's rows came.
ARRIVAL_ORDER_COLUMN = "load_arrival"

type Transform = Callable[[DataFrame], DataFrame]


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows that a DELETE leaves, those for which ``condition`` is null included."""
    return rows.where(~coalesce(condition, lit(False)))


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """The rows after an UPDATE. All ``values`` see the old row, and each takes its column's type."""
    typed = {
        name: value.cast(rows.schema[name].dataType) for name, value in values.items()
    }
    return rows.select(
        [
            (
                when(condition, typed[name]).otherwise(column(name)).alias(name)
                if name in typed
                else column(name)
            )
            for name in rows.columns
        ]
    )


class NetChanges(NamedTuple):
    """What a change extract amounts to: each key's last row, and every row without a full key."""

    keyed: DataFrame
    keyless: DataFrame


def drop_all_null_rows(
    rows: DataFrame, listed: Sequence[str] | None = None
) -> DataFrame:
    """Drop the rows in which every listed column (by default: every column) is null."""
    return rows.where(any_not_null(listed or rows.columns))


def compute_net_changes(
    incoming: DataFrame, keys: Sequence[str], listed: Sequence[str]
) -> NetChanges:
    """Reduce rows to the effect of applying them one by one in the order of their ``ARRIVAL`` column."""
    meaningful = drop_all_null_rows(incoming, listed)
    return NetChanges(
        keyed=latest_per_key(
            meaningful.where(all_not_null(keys)), keys, ARRIVAL_ORDER_COLUMN
        ).drop(ARRIVAL_ORDER_COLUMN),
        keyless=meaningful.where(~all_not_null(keys)).drop(ARRIVAL_ORDER_COLUMN),
    )


def upsert(
    stored: DataFrame,
    changes: NetChanges,
    keys: Sequence[str],
    listed: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """The stored rows after the changes. Inserted rows have null in the columns that the changes lack.

    This is a left join and an anti join because a full outer join can't be split on a hot key.
    """
    updated = apply_updates(stored, changes, keys, listed, version)
    return updated.unionByName(
        find_inserts(stored, changes, keys), allowMissingColumns=True
    )


def apply_updates(
    stored: DataFrame,
    changes: NetChanges,
    keys: Sequence[str],
    listed: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """All stored rows. Each with a changed key takes the incoming ``listed`` columns, nulls too, and keeps its others.

    With a ``version`` column that happens only if the incoming version is higher. An incoming column
    that isn't listed, such as a new auto-increment number, is meant for inserted rows only.
    """
    wins = _is_newer_version(version) if version else column(keys[0], "new").isNotNull()

    def value(name: str) -> Column:
        kept = column(name, "old")
        return (
            when(wins, column(name, "new")).otherwise(kept).alias(name)
            if name in listed
            else kept
        )

    matched = stored.alias("old").join(
        changes.keyed.alias("new"), key_join_condition(keys, "old", "new"), "left"
    )
    return matched.select(*map(value, stored.columns))


def find_inserts(
    stored: DataFrame, changes: NetChanges, keys: Sequence[str]
) -> DataFrame:
    """The changes that match no stored row."""
    return anti_join_unique(changes.keyed, stored, keys).unionByName(changes.keyless)


def find_superseded_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], version: str | None
) -> DataFrame:
    """The stored rows that an upsert of ``incoming`` would update."""
    if not version:
        return semi_join(stored, incoming, keys)
    highest = incoming.groupBy(struct(*columns(keys)).alias("_key")).agg(
        F.max(column(version)).alias(version)
    )
    newest = highest.select("_key.*", column(version)).alias("new")
    return stored.alias("old").join(
        newest,
        key_join_condition(keys, "old", "new") & _is_newer_version(version),
        "left_semi",
    )


def _is_newer_version(version: str) -> Column:
    old = column(version, "old")
    new = column(version, "new")
    return (new > old) | (old.isNull() & new.isNotNull())
