"""Exceptions raised by the loader. Spark and database errors propagate unchanged."""


class LoadError(Exception):
    """Base class for loader errors."""


class SpecError(LoadError):
    """A job spec or field map is invalid."""


class SettingsError(LoadError):
    """A setting is missing or has a value that makes no sense."""


class TableError(LoadError):
    """A table is missing, or a write or statement is incompatible with it."""


class ShutdownError(LoadError):
    """Work was not completed because the service or Spark is shutting down."""


class JobFailed(LoadError):
    """A job failed and the caller requested an exception on failure."""
