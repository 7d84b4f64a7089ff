"""DuckDB queries for the expected results of the ``log`` jobs."""

from loadwright.jobs.specs_sql import SPEC_TABLES

_LOG_LINES = """(
    SELECT DISTINCT *,
           CASE WHEN log_text = 'run started' THEN 'running' WHEN log_text = 'run succeeded' THEN 'succeeded'
                WHEN starts_with(log_text, 'run failed: ') THEN 'failed' END AS says
    FROM process_log
)"""
_RUN_STARTS = (
    f"(SELECT process_id, as_on AS started_at FROM {_LOG_LINES} WHERE says = 'running')"
)
_ROW_COUNT_PATTERN = r"'^step (\d{1,9}): fetched (\d{1,12}) rows$'"
_FETCHED_ROW_COUNT = (
    f"try_cast(regexp_extract(log_text, {_ROW_COUNT_PATTERN}, 2) AS BIGINT)"
)

RUNS = f"""
    SELECT s.process_id, started_at, min(as_on) FILTER (says != 'running') AS ended_at,
           coalesce(first(says ORDER BY as_on, says) FILTER (says != 'running'), 'unfinished') AS status,
           date_sub('second', started_at, ended_at) AS seconds, count(*) AS line_count,
           coalesce(sum({_FETCHED_ROW_COUNT}), 0)::BIGINT AS rows_fetched
    FROM {_LOG_LINES} l ASOF JOIN {_RUN_STARTS} s ON l.process_id = s.process_id AND as_on >= started_at
    GROUP BY s.process_id, started_at
"""

STEP_VOLUMES = f"""
    SELECT as_on::DATE AS log_day, regexp_extract(log_text, {_ROW_COUNT_PATTERN}, 1)::INTEGER AS step, count(*) AS fetches,
           count(*) FILTER ({_FETCHED_ROW_COUNT} = 0) AS empty_fetches, sum({_FETCHED_ROW_COUNT})::BIGINT AS rows_fetched,
           max({_FETCHED_ROW_COUNT}) AS largest_fetch, count(DISTINCT process_id) AS process_count
    FROM {_LOG_LINES} WHERE regexp_matches(log_text, {_ROW_COUNT_PATTERN}) GROUP BY log_day, step
"""

FAILURE_CAUSES = f"""
    SELECT regexp_replace(split_part(log_text[13:], chr(10), 1), '[0-9]+', '#', 'g') AS cause, count(*) AS failures,
           count(DISTINCT process_id) AS process_count, min(as_on) AS first_seen, max(as_on) AS last_seen
    FROM {_LOG_LINES} WHERE says = 'failed' GROUP BY cause
"""

PICKUPS = f"""
    WITH {SPEC_TABLES}
    SELECT partition_no, msg_offset, h.process_id, min(s.started_at) AS started_at,
           date_sub('second', msg_ts, min(s.started_at)) AS wait_seconds, count(s.started_at) = 0 AS lost
    FROM headers h JOIN jobs USING (partition_no, msg_offset)
    LEFT JOIN {_RUN_STARTS} s ON s.process_id = h.process_id AND s.started_at >= msg_ts
    WHERE h.process_id IS NOT NULL AND step_count > 0
    GROUP BY partition_no, msg_offset, h.process_id, msg_ts
"""

PROCESS_STATUS = f"""
    SELECT process_id,
           coalesce(last(says ORDER BY as_on, list_position(['running', 'succeeded', 'failed'], says))
                    FILTER (says IS NOT NULL), 'unknown') AS status,
           count(*) FILTER (says = 'running') AS starts, count(*) FILTER (says = 'succeeded') AS successes,
           count(*) FILTER (says = 'failed') AS failures, max(as_on) AS last_seen
    FROM {_LOG_LINES} GROUP BY process_id
"""
