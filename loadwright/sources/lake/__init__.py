"""Load sources and targets backed by Parquet tables in the Spark catalog."""

from loadwright.sources.lake.lake import Lake

__all__ = ["Lake"]
