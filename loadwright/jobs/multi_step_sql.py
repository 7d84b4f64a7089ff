"""DuckDB queries for the expected results of the ``multi_step`` jobs."""

from loadwright.jobs.ledger_sql import (
    DAILY_TOTALS,
    JOURNAL,
    LATEST_POSTINGS,
    POSTING_COLUMNS,
)

BALANCES_AFTER_CLOSING_MARCH = f"""
    WITH postings AS (
        SELECT * FROM dw_postings
        UNION ALL SELECT * FROM {JOURNAL} WHERE strftime(booked_on, '%Y-%m') = '2025-03'
    ),
    fetched AS (
        SELECT account_id, booked_on, 'EUR', count(*), sum(amount)::DECIMAL(25,2), NULL
        FROM postings WHERE currency = 'EUR' GROUP BY account_id, booked_on
    )
    SELECT * FROM dw_balances WHERE (currency = 'EUR' AND EXISTS (SELECT 1 FROM fetched)) IS NOT TRUE
    UNION ALL SELECT * FROM fetched
"""

AFTER_HOLDING_VOIDED = f"""
    SELECT * REPLACE (if(status_code = 'VOID', 'held', load_note) AS load_note)
    FROM (SELECT * FROM dw_postings UNION ALL SELECT * FROM {JOURNAL})
"""

AFTER_RENEWING_PENDING = f"""
    SELECT * FROM dw_postings WHERE status_code IS DISTINCT FROM 'PENDING'
    UNION ALL
    SELECT * REPLACE ('EXPIRED' AS status_code) FROM dw_postings d
    WHERE d.status_code = 'PENDING' AND booked_on < DATE '2025-02-01'
    UNION ALL
    SELECT * FROM {JOURNAL} WHERE status_code = 'PENDING' AND booked_on >= DATE '2025-02-01'
"""

AFTER_PUBLISHING_LATEST = f"""
    SELECT * FROM dw_postings WHERE posting_id NOT IN (SELECT txn_id FROM src_postings)
    UNION ALL SELECT {POSTING_COLUMNS}, NULL FROM {LATEST_POSTINGS}
"""

AFTER_EMPTY_EXTRACT = "SELECT * REPLACE (if(ledger = 1, 'no new rows', load_note) AS load_note) FROM dw_postings"

FAN_OUT_COUNTS = f"""
    WITH fetched AS (
        SELECT count(*) AS everything, count(*) FILTER (ledger_no = 2) AS ledger_two,
               (SELECT count(*) FROM {DAILY_TOTALS} WHERE currency = 'USD') AS dollars
        FROM src_postings
    ),
    steps (step, target_table, rows_before, rows_fetched, matching) AS (
        SELECT 0, 'posting_archive', 0, everything, 0 FROM fetched
        UNION ALL
        SELECT 1, 'dw_postings', count(*), (SELECT ledger_two FROM fetched), count(*) FILTER (ledger = 2)
        FROM dw_postings
        UNION ALL
        SELECT 2, 'dw_balances', count(*), (SELECT dollars FROM fetched), count(*) FILTER (currency = 'USD')
        FROM dw_balances
    ),
    done AS (
        SELECT * EXCLUDE (matching), if(rows_fetched > 0, matching, 0) AS rows_deleted,
               rows_before - rows_deleted + rows_fetched AS rows_after
        FROM steps
    )
    SELECT * FROM done UNION ALL SELECT 3, target_table, rows_after, 0, 0, rows_after FROM done WHERE step = 1
"""

CHANGE_FEED = """
    SELECT 'postings' AS origin, txn_id AS source_id, acct_id AS account_id, branch_cd AS branch_code,
           changed_ts AS changed_at, memo AS description
    FROM src_postings
    UNION ALL SELECT 'accounts', extract_seq, acct_id, branch_cd, changed_ts, NULL FROM src_accounts
    UNION ALL SELECT 'invoices', line_seq, NULL, branch_cd, NULL, remark FROM src_invoices
"""
