"""DuckDB reference queries that define the expected output of the ``topic`` jobs."""

from loadwright.operators.control_records import JOB_KEY_PREFIX

JOB_RECORDS = f"""
    SELECT DISTINCT partition_no, msg_offset, topic, msg_key, msg_value, msg_ts
    FROM control_records WHERE starts_with(msg_key, '{JOB_KEY_PREFIX}')
"""

# Parses the record value as JSON, yielding null if it isn't a valid JSON object.
SPEC_DOCUMENT = r"if(json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{'), msg_value, NULL)::JSON"

QUARANTINED_JOBS = f"""
    SELECT partition_no, msg_offset, msg_key, msg_value,
           CASE WHEN coalesce(msg_value, '') = '' THEN 'no_value' WHEN doc IS NULL THEN 'unreadable'
                ELSE 'no_process_id' END AS reason
    FROM (SELECT *, {SPEC_DOCUMENT} AS doc FROM ({JOB_RECORDS}))
    WHERE (doc ->> 'process_id') IS NULL
"""

BATCH_COUNTS = f"""
    SELECT date_trunc('minute', msg_ts) AS batch_start, count(*) AS record_count,
           count(*) FILTER (starts_with(msg_key, '{JOB_KEY_PREFIX}')) AS job_count
    FROM (SELECT DISTINCT * FROM control_records) GROUP BY batch_start
"""

OFFSET_PROGRESS = """
    SELECT partition_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
           count(DISTINCT msg_offset) AS record_count, count(*) - record_count AS redelivered,
           next_offset - first_offset - record_count AS skipped_offsets
    FROM control_records GROUP BY partition_no
"""

_JOBS_WITH_BATCH_START = (
    f"(SELECT *, date_trunc('minute', msg_ts) AS batch_start FROM ({JOB_RECORDS}))"
)

FIRST_JOB_PER_KEY = f"""
    SELECT batch_start, msg_key, partition_no, msg_offset, msg_value,
           count(*) OVER (PARTITION BY batch_start, msg_key) - 1 AS later_records
    FROM {_JOBS_WITH_BATCH_START}
    QUALIFY row_number() OVER (PARTITION BY batch_start, msg_key ORDER BY partition_no, msg_offset) = 1
"""

DISPATCH_ORDER = f"""
    SELECT partition_no, msg_offset, msg_key, batch_start,
           row_number() OVER (PARTITION BY batch_start ORDER BY partition_no, msg_offset) AS turn,
           count(*) OVER (PARTITION BY batch_start) AS batch_jobs
    FROM {_JOBS_WITH_BATCH_START}
"""
