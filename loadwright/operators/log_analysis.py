"""Reports over process log lines (process_id, log_text and as_on). Duplicate lines are counted once.

Retries reuse their process id, and all jobs without an id share the default one. The log can
therefore be heavily skewed by process id, so sorting an id's lines is spread across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    percentile_approx,
    when,
)

from loadwright.functions import log_lines
from loadwright.functions.times import week_start, seconds_between
from loadwright.operators.control_records import RECORD_ID_COLUMNS
from loadwright.operators.ordered import OrderedRows
from loadwright.scratch import Scratch

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.select("process_id", "log_text", "as_on").distinct()


def summarize_runs(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per start line, with the run's end time, status, duration, line count and rows fetched.

    Each line is assigned to the latest run of its process that started at or before it. A run ends
    at its earliest success or failure line; on a tie, failure takes precedence.
    """
    text = col("log_text")
    events = _deduplicate_lines(lines).select(
        "process_id",
        "as_on",
        (~log_lines.is_start(text)).alias("follows"),
        F.hash(text).alias("tie"),
        when(log_lines.is_failure(text), False)
        .when(log_lines.is_success(text), True)
        .alias("succeeded"),
        log_lines.extract_row_count(text).alias("row_count"),
    )
    start_time = expr("if(follows, NULL, as_on)")
    ordered = OrderedRows.of(
        events, ["process_id"], ["as_on", "follows", "tie"], scratch
    )
    status = "CASE WHEN ended_at IS NULL THEN 'unfinished' WHEN ended_at = failed_at THEN 'failed' ELSE 'succeeded' END"
    return (
        ordered.with_previous("earlier_start", start_time)
        .rows.withColumn("started_at", coalesce(start_time, "earlier_start"))
        .where("started_at IS NOT NULL")
        .groupBy("process_id", "started_at")
        .agg(
            expr("min(as_on) FILTER (WHERE succeeded IS NOT NULL) AS ended_at"),
            expr("min(as_on) FILTER (WHERE NOT succeeded) AS failed_at"),
            expr("count(*) AS line_count"),
            expr("coalesce(sum(row_count), 0) AS rows_fetched"),
        )
        .select(
            "process_id",
            "started_at",
            "ended_at",
            expr(status).alias("status"),
            seconds_between(col("started_at"), col("ended_at")).alias("seconds"),
            "line_count",
            "rows_fetched",
        )
    )


def weekly_durations(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the count and the max, median and 95th percentile duration of finished runs, by start week."""
    finished = summarize_runs(
        lines.where(log_lines.is_run_boundary(col("log_text"))), scratch
    ).where("ended_at IS NOT NULL")
    return (
        finished.groupBy(week_start(col("started_at")).alias("week_start"))
        .agg(
            count("*").alias("run_count"),
            F.max("seconds").alias("max_seconds"),
            percentile_approx("seconds", [0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
        )
    )


def step_volumes(lines: DataFrame) -> DataFrame:
    """Aggregate fetched row counts and empty fetches by day and step number."""
    text = col("log_text")
    return (
        _deduplicate_lines(lines.where(log_lines.is_row_count_line(text)))
        .withColumn("row_count", log_lines.extract_row_count(text))
        .groupBy(
            expr("date(as_on) AS log_day"),
            log_lines.extract_step_number(text).alias("step"),
        )
        .agg(
            expr("count(*) AS fetches"),
            expr("count_if(row_count = 0) AS empty_fetches"),
            expr("sum(row_count) AS rows_fetched"),
            expr("max(row_count) AS largest_fetch"),
            expr("count(DISTINCT process_id) AS process_count"),
        )
    )


def failure_causes(lines: DataFrame) -> DataFrame:
    """Group failures by the first line of their error message, ignoring numbers."""
    text = col("log_text")
    return (
        _deduplicate_lines(lines.where(log_lines.is_failure(text)))
        .groupBy(log_lines.extract_failure_cause(text).alias("cause"))
        .agg(
            count("*").alias("failures"),
            count_distinct("process_id").alias("process_count"),
            F.min("as_on").alias("first_seen"),
            F.max("as_on").alias("last_seen"),
        )
    )


def match_jobs_to_starts(
    submitted: DataFrame, lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Match each submitted job to the first start of its ``process_id`` at or after its ``msg_ts``.

    This is a forward as-of join. Jobs and starts are unioned into one timeline because a regular
    join would pair each job with every later start of its process.
    """
    # Materialize the jobs: range partitioning reads its input twice, and they may be expensive to compute.
    jobs = scratch.keep(
        submitted.selectExpr(
            *RECORD_ID_COLUMNS, "process_id", "msg_ts AS as_on", "false AS is_start"
        )
    ).rows
    starts = _deduplicate_lines(lines.where(log_lines.is_start(col("log_text"))))
    timeline = jobs.unionByName(
        starts.selectExpr("process_id", "as_on", "true AS is_start"),
        allowMissingColumns=True,
    )
    return (
        OrderedRows.of(
            timeline, ["process_id"], ["as_on", "is_start", *RECORD_ID_COLUMNS], scratch
        )
        .with_next("started_at", expr("if(is_start, as_on, NULL)"))
        .rows.where("NOT is_start")
        .select(
            *RECORD_ID_COLUMNS,
            "process_id",
            "started_at",
            seconds_between(col("as_on"), col("started_at")).alias("wait_seconds"),
            isnull("started_at").alias("lost"),
        )
    )
