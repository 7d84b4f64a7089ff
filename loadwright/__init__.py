"""Declarative loading of tables and streams on PySpark."""

from loadwright.errors import JobFailed, LoadError, SettingsError, SpecError, TableError
from loadwright.loader import Loader
from loadwright.operators.field_map import Field, FieldMap
from loadwright.plans.load import Load, Mode
from loadwright.scratch import releasing
from loadwright.session import build_session
from loadwright.settings import Settings
from loadwright.sources.jdbc import Database
from loadwright.sources.lake import Lake
from loadwright.sources.profiles import Profile
from loadwright.sources.store import Split
from loadwright.sources.upsert_format import register_upsert_format

__all__ = [
    "Database",
    "Field",
    "FieldMap",
    "JobFailed",
    "Lake",
    "Load",
    "LoadError",
    "Loader",
    "Mode",
    "Profile",
    "Settings",
    "SettingsError",
    "SpecError",
    "Split",
    "TableError",
    "build_session",
    "register_upsert_format",
    "releasing",
]
