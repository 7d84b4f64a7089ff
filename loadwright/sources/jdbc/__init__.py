"""JDBC databases as load sources and targets."""

from loadwright.sources.jdbc.database import Database

__all__ = ["Database"]
