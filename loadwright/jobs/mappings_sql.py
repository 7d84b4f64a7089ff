"""DuckDB queries for the expected results of the ``mappings`` jobs."""

from loadwright.jobs.ledger_sql import ACCOUNT_COLUMNS, ACCOUNT_HAS_VALUE

DESCRIBED_POSTINGS = """
    SELECT txn_id AS posting_id, acct_id AS account_id, amt AS amount, amt AS original_amount, ccy,
           memo AS description
    FROM src_postings
"""

UNMAPPED_ACCOUNT_CHANGES = "SELECT * FROM src_accounts"

DERIVED_POSTINGS = """
    SELECT txn_id || '-' || version_no AS posting_ref,
           if(trim(branch_cd, ' ') != '', upper(trim(branch_cd, ' ')), 'UNKNOWN') AS branch_code,
           CASE WHEN amt < 0 THEN 'credit' WHEN amt IS NOT NULL THEN 'debit' END AS side,
           abs(amt) AS magnitude, date_trunc('month', book_dt)::DATE AS booked_month,
           (changed_ts::DATE - book_dt)::INTEGER AS days_late, 'ledger' AS origin
    FROM src_postings
"""

MEANINGFUL_ACCOUNT_CHANGES = (
    f"SELECT {ACCOUNT_COLUMNS} FROM src_accounts WHERE {ACCOUNT_HAS_VALUE}"
)
