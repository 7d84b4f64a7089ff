"""Workspace helpers that provide input tables and output storage for the built-in jobs."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.columns import columns
from loadwright.loader import Loader
from loadwright.scratch import Scratch, register_cleanup
from loadwright.settings import Settings
from loadwright.sources.profiles import LAKE_URL

_BASE_SETTINGS = {"lake.auto-increment.dw_accounts": "account_sk"}
# Both connection profiles used by the job specs point to the workspace's lake.
LAKE_PROFILES = {
    "ledger.datasource.url": LAKE_URL,
    "warehouse.datasource.url": LAKE_URL,
    "lake.aliases": "warehouse_db",
}
# For jobs that update dw_postings repeatedly: after the initial copy, only affected ledger partitions are rewritten.
POSTINGS_BY_LEDGER = {"lake.partition-by.dw_postings": "ledger"}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def open_workspace(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    settings: Mapping[str, object] = LAKE_PROFILES,
) -> Loader:
    """Create a loader with a new working directory on shared storage and a new database with ``tables`` attached.

    Both are cleaned up when the enclosing ``releasing`` block exits, if there is one.
    """
    table_settings = {
        f"lake.table.{table}": table_path(data_dir, table) for table in tables
    }
    workspace_settings = {
        "work.folder": Scratch(spark, "workspace").path,
        "lake.database": f"workspace_{uuid.uuid4().hex}",
    }
    register_cleanup(
        lambda: spark.sql(
            f"DROP DATABASE IF EXISTS {workspace_settings['lake.database']} CASCADE"
        )
    )
    return Loader(
        spark,
        Settings(
            {**_BASE_SETTINGS, **workspace_settings, **table_settings, **settings}
        ),
    )


def run_spec_and_read_table(
    loader: Loader, spec: Mapping[str, object], table: str
) -> DataFrame:
    """Run a spec, raising on failure, then read ``table`` from the lake."""
    loader.run(spec).or_raise()
    return loader.lake.read(table)


def read_in_source_column_order(loader: Loader, table: str) -> DataFrame:
    """Read an attached table in the column order of its source files, regardless of partitioning."""
    source_df = loader.spark.read.parquet(
        loader.settings.require(f"lake.table.{table}")
    )
    return loader.lake.read(table).select(*columns(source_df.columns))
