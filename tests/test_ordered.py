"""Tests comparing chunked window operations with native Spark windows for keys that span many chunks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, last, row_number

from loadwright.operators.history import build_validity_periods
from loadwright.operators.ordered import OrderedRows
from tests.helpers import row_multiset, create_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return skewed rows: about half share one key, a quarter have a null key, and most chunks have only null values."""
    rng = random.Random(5)
    keys = [rng.choice(["hot", "hot", None, f"key {n % 9}"]) for n in range(600)]
    values = [n if rng.random() < 0.02 else None for n in range(600)]
    return create_df(
        spark,
        "key string, n int, value int",
        zip(keys, range(600), values, strict=True),
    )


def test_chunked_windows_match_native_windows(rows, scratch):
    value = col("value")
    window = Window.partitionBy("key").orderBy("n")
    ordered = OrderedRows.of(rows, ["key"], ["n"], scratch)
    previous_value = last(value, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = first(value, True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    position_cols = row_number().over(window), count("*").over(
        Window.partitionBy("key")
    )
    assert row_multiset(ordered.with_previous("earlier", value).rows) == row_multiset(
        rows.select("*", previous_value)
    )
    assert row_multiset(ordered.with_next("later", value).rows) == row_multiset(
        rows.select("*", next_value)
    )
    assert row_multiset(ordered.with_position("place", "size").rows) == row_multiset(
        rows.select("*", *position_cols)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_and_previous_values_propagate_across_chunks(
    rows, scratch, keys
):
    ordered = OrderedRows.of(rows, keys, ["n"], scratch)
    window = Window.partitionBy(*keys).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    values = {"last_value": col("value"), "last_key": col("key")}
    previous_values = (
        last(value, True).over(preceding_window) for value in values.values()
    )
    assert row_multiset(ordered.with_previous_values(values).rows) == row_multiset(
        rows.select("*", *previous_values)
    )
    assert row_multiset(
        ordered.with_running_total("total", col("n")).rows
    ) == row_multiset(rows.select("*", F.sum("n").over(window)))


def test_hot_key_is_split_into_balanced_chunks(rows, scratch):
    chunked_df = OrderedRows.of(rows, ["key"], ["n"], scratch).chunked
    assert max(row_multiset(chunked_df.drop(*rows.columns)).values()) < 100


def test_empty_input_returns_empty_result(rows, scratch):
    assert (
        OrderedRows.of(rows.where("n < 0"), ["key"], ["n"], scratch)
        .with_position("place", "size")
        .rows.isEmpty()
    )


def test_validity_period_starts_when_tracked_value_changes(spark, scratch):
    excluded_rows = [(1, None, "b"), (None, 5, "c"), (1, 30, "superseded")]
    states = [*excluded_rows, (1, 10, None), (1, 20, None), (1, 30, "a"), (1, 40, None)]
    changes_df = create_df(
        spark,
        "seq int, id int, at int, state string",
        [(n, *row) for n, row in enumerate(states)],
    )
    assert row_multiset(
        build_validity_periods(changes_df, ["id"], "at", "seq", ["state"], scratch)
    ) == row_multiset(
        [(1, 10, 30, False, None), (1, 30, 40, False, "a"), (1, 40, None, True, None)]
    )
