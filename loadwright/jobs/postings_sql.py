"""DuckDB reference queries that define the expected output of the ``postings`` jobs."""

from loadwright.jobs.ledger_sql import JOURNAL

AFTER_APPENDING_ALL = f"SELECT * FROM dw_postings UNION ALL SELECT * FROM {JOURNAL}"

AFTER_RELOADING_LEDGER_DAY = f"""
    WITH fetched AS (SELECT * FROM {JOURNAL} WHERE ledger = 1 AND booked_on = DATE '2025-01-31')
    SELECT * FROM dw_postings
    WHERE (ledger = 1 AND booked_on = DATE '2025-01-31' AND EXISTS (SELECT 1 FROM fetched)) IS NOT TRUE
    UNION ALL SELECT * FROM fetched
"""

AFTER_RELOADING_CORRECTED_DAYS = f"""
    WITH slices AS (SELECT DISTINCT account_id, booked_on FROM {JOURNAL} WHERE revision > 1)
    SELECT * FROM dw_postings ANTI JOIN slices USING (account_id, booked_on)
    UNION ALL SELECT * FROM {JOURNAL} j SEMI JOIN slices USING (account_id, booked_on)
"""

AFTER_RELOADING_LEDGER_PARTITION = f"""
    WITH fetched AS (SELECT * FROM {JOURNAL} WHERE ledger = 2)
    SELECT * EXCLUDE (ledger), ledger
    FROM (SELECT * FROM dw_postings ANTI JOIN fetched USING (ledger) UNION ALL SELECT * FROM fetched)
"""

AFTER_REFRESH = f"""
    SELECT DISTINCT * FROM {JOURNAL}
    UNION ALL SELECT * FROM dw_postings WHERE NOT EXISTS (SELECT 1 FROM src_postings)
"""

AFTER_APPENDING_CHANGED = f"""
    SELECT * FROM dw_postings
    UNION ALL
    SELECT DISTINCT * FROM {JOURNAL}
    WHERE changed_at > coalesce((SELECT max(changed_at) FROM dw_postings), '-infinity'::TIMESTAMP)
"""

AFTER_APPENDING_MISSING = f"""
    SELECT * FROM dw_postings
    UNION ALL SELECT DISTINCT * FROM {JOURNAL} j ANTI JOIN dw_postings USING (posting_id, revision)
"""

AFTER_DELETING_BY_KEY = """
    SELECT * FROM dw_postings
    WHERE (currency = 'EUR' AND ledger = 1 AND tax_rate = 0.25 AND booked_on = DATE '2025-01-31') IS NOT TRUE
"""

RECONCILIATION_FINDINGS = f"""
    WITH source AS (SELECT DISTINCT * EXCLUDE (load_note) FROM {JOURNAL}),
    stale AS (SELECT * EXCLUDE (load_note) FROM dw_postings EXCEPT SELECT * FROM source),
    stored AS (SELECT posting_id, revision, count(*) AS copies FROM dw_postings GROUP BY ALL),
    judged AS (
        SELECT posting_id, revision,
               CASE WHEN copies IS NULL THEN 'missing' WHEN in_source IS NULL THEN 'extra'
                    WHEN is_stale THEN 'changed' WHEN copies > 1 THEN 'doubled' END AS finding,
               coalesce(copies, 0) AS target_rows
        FROM (SELECT posting_id, revision, true AS in_source FROM source)
        FULL JOIN stored USING (posting_id, revision)
        LEFT JOIN (SELECT DISTINCT posting_id, revision, true AS is_stale FROM stale) USING (posting_id, revision)
    )
    SELECT * FROM judged WHERE finding IS NOT NULL
"""

AFTER_RELOADING_MONTH_FOLDER = f"""
    WITH fetched AS (SELECT * FROM {JOURNAL} WHERE strftime(booked_on, '%Y-%m') = '2025-02')
    SELECT *, coalesce(strftime(booked_on, '%Y-%m'), 'none') AS booked_month
    FROM (
        SELECT * FROM dw_postings
        WHERE (strftime(booked_on, '%Y-%m') = '2025-02' AND EXISTS (SELECT 1 FROM fetched)) IS NOT TRUE
        UNION ALL SELECT * FROM fetched
    )
"""
