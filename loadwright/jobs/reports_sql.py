"""DuckDB reference queries that define the expected output of the ``reports`` jobs."""

from loadwright.jobs.ledger_sql import LATEST_POSTINGS

WIDE_POSTINGS = """
    SELECT txn_id, version_no, acct_id, book_dt, amt, holder_name, segment_code, branch_nm, region_cd
    FROM src_postings JOIN dw_accounts ON account_id = acct_id LEFT JOIN branches USING (branch_cd)
"""

PENDING_ACCOUNTS = """
    SELECT account_id, holder_name, segment_code, credit_limit FROM dw_accounts
    WHERE EXISTS (SELECT 1 FROM src_postings WHERE acct_id = account_id AND status_cd = 'PENDING')
      AND NOT EXISTS (SELECT 1 FROM src_postings WHERE acct_id = account_id AND status_cd = 'VOID')
"""

SUBTOTALS = f"""
    SELECT (3 - grouping(ccy) - grouping(branch_cd) - grouping(booked_month))::INTEGER AS detail_level,
           ccy, branch_cd, booked_month, count(*) AS posting_count, count(DISTINCT acct_id) AS account_count,
           sum(amt)::DECIMAL(25,2) AS total_amount
    FROM (SELECT *, date_trunc('month', book_dt)::DATE AS booked_month FROM {LATEST_POSTINGS})
    GROUP BY ROLLUP (ccy, branch_cd, booked_month) HAVING count(*) > 0
"""

STATEMENTS = f"""
    SELECT txn_id, acct_id, book_dt, amt, row_number() OVER lines AS line_no, lag(amt) OVER lines AS previous_amt,
           (sum(coalesce(amt, 0)) OVER (lines ROWS UNBOUNDED PRECEDING))::DECIMAL(25,2) AS running_total,
           (sum(coalesce(amt, 0)) OVER (lines ROWS 6 PRECEDING))::DECIMAL(25,2) AS moving_total
    FROM {LATEST_POSTINGS} WHERE acct_id IS NOT NULL
    WINDOW lines AS (PARTITION BY acct_id ORDER BY book_dt NULLS LAST, txn_id)
"""

ACCOUNT_DAYS = """
    WITH s AS (SELECT acct_id AS account_id, book_dt AS booked_on FROM src_postings),
    t AS (SELECT account_id, booked_on FROM dw_balances)
    SELECT *, 'both' AS found_in FROM (FROM s INTERSECT FROM t)
    UNION ALL SELECT *, 'source' FROM (FROM s EXCEPT FROM t)
    UNION ALL SELECT *, 'target' FROM (FROM t EXCEPT FROM s)
"""

LARGEST_POSTINGS = f"""
    SELECT (row_number() OVER (ORDER BY amt DESC, txn_id))::INTEGER AS place, txn_id, acct_id, amt, ccy
    FROM {LATEST_POSTINGS} WHERE amt IS NOT NULL QUALIFY place <= 100
"""
