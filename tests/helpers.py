"""Helpers for building small DataFrames and job specs, and for comparing results regardless of row order."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright import Field, FieldMap
from loadwright.operators.control_records import JOB_KEY_PREFIX
from loadwright.plans.spec import fields_to_members

# Maps DuckDB type names to Spark's where they differ by more than case.
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def tables_folder(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(root) / name)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def step(
    table: str, query: str, *fields: Field, **members: object
) -> dict[str, object]:
    """Build a step's spec members without the step number prefix. Source and target default to the ``lake`` profile."""
    mappings = {
        name.removeprefix("0-"): value
        for name, value in fields_to_members(0, FieldMap(fields)).items()
    }
    overrides = {
        name.replace("_", "-", 1 if name.startswith("parameter") else -1): v
        for name, v in members.items()
    }
    return {
        "source": "lake",
        "target": "lake",
        "target-table": table,
        "query": query,
        **mappings,
        **overrides,
    }


def spec(*steps: Mapping[str, object], process_id: object = "7") -> str:
    numbered = {
        f"{number}-{name}": value
        for number, members in enumerate(steps)
        for name, value in members.items()
    }
    return json.dumps({"process_id": process_id, "0-id": "test", **numbered})


def record(
    offset: int,
    value: str | None,
    key: str | None = JOB_KEY_PREFIX,
    partition: int = 0,
    sent: datetime = datetime(2025, 1, 1),
) -> tuple:
    """Build a control record matching ``RECORD_SCHEMA``."""
    return partition, offset, "control", key, value, sent


def sqlite_profile(name: str, path: Path) -> dict[str, str]:
    return {
        f"{name}.datasource.url": f"jdbc:sqlite:{path}",
        f"{name}.datasource.driver-class-name": "org.sqlite.JDBC",
    }


def data_files(directory: Path) -> dict[Path, tuple[int, int]]:
    """Map each Parquet file under a directory to its inode and mtime, so tests can detect rewrites."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob("*.parquet")
    }


def row_multiset(data: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison, treating NaNs as equal."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by file scans before filtering. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
