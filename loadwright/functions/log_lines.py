"""Process log message templates, and column expressions for matching and parsing them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

# One template per message type, in the order that a job logs them.
MESSAGE_TEMPLATES = {
    "start": "run started",
    "pre": "step {step}: pre statement {statement}",
    "build": "step {step}: building query",
    "fetch": "step {step}: fetching",
    "count": "step {step}: fetched {row_count} rows",
    "empty": "step {step}: nothing to load",
    "load": "step {step}: loading",
    "delete": "step {step}: deleting old rows",
    "post": "step {step}: post statement {statement}",
    "success": "run succeeded",
    "failure": "run failed: {error}",
}

_FAILURE_PREFIX = MESSAGE_TEMPLATES["failure"].format(error="")
_ROW_COUNT_PATTERN = (
    r"\A"
    + MESSAGE_TEMPLATES["count"].format(step="([0-9]{1,9})", row_count="([0-9]{1,12})")
    + r"\z"
)


def is_start(text: Column) -> Column:
    """Return whether the line marks the start of a run."""
    return text == MESSAGE_TEMPLATES["start"]


def is_success(text: Column) -> Column:
    """Return whether the line marks the end of a successful run."""
    return text == MESSAGE_TEMPLATES["success"]


def is_failure(text: Column) -> Column:
    """Return whether the line marks the end of a failed run."""
    return text.startswith(_FAILURE_PREFIX)


def is_run_boundary(text: Column) -> Column:
    """Return whether the line marks the start or end of a run."""
    return is_start(text) | is_success(text) | is_failure(text)


def is_row_count_line(text: Column) -> Column:
    """Return whether the line reports how many rows a step fetched."""
    return text.rlike(_ROW_COUNT_PATTERN)


def extract_step_number(text: Column) -> Column:
    """Extract the step number from a row count line, or null for other lines."""
    return when(
        is_row_count_line(text), regexp_extract(text, _ROW_COUNT_PATTERN, 1).cast("int")
    )


def extract_row_count(text: Column) -> Column:
    """Extract the row count from a row count line, or null for other lines."""
    return when(
        is_row_count_line(text),
        regexp_extract(text, _ROW_COUNT_PATTERN, 2).cast("bigint"),
    )


def extract_failure_cause(text: Column) -> Column:
    """Extract the first line of the error from a failure message, masking each digit sequence as '#'."""
    error = substr(text, lit(len(_FAILURE_PREFIX) + 1))
    return regexp_replace(substring_index(error, "\n", 1), "[0-9]+", "#")
