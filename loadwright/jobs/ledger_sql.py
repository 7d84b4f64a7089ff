"""DuckDB SQL fragments shared by the expected-result queries."""

POSTING_COLUMNS = """
    txn_id AS posting_id, version_no AS revision, acct_id AS account_id, branch_cd AS branch_code,
    ledger_no AS ledger, book_dt AS booked_on, amt AS amount, ccy AS currency, tax_rate,
    status_cd AS status_code, changed_ts AS changed_at
"""
# The journal (src_postings) projected to the dw_postings schema.
JOURNAL = f"(SELECT {POSTING_COLUMNS}, NULL::VARCHAR AS load_note FROM src_postings)"

ACCOUNT_COLUMNS = """
    acct_id AS account_id, holder_nm AS holder_name, segment_cd AS segment_code, branch_cd AS branch_code,
    parent_acct_id AS parent_account_id, credit_lim AS credit_limit
"""
ACCOUNT_HAS_VALUE = """(
    acct_id IS NOT NULL OR holder_nm IS NOT NULL OR segment_cd IS NOT NULL OR branch_cd IS NOT NULL
    OR parent_acct_id IS NOT NULL OR credit_lim IS NOT NULL
)"""

LATEST_POSTINGS = """(
    SELECT * FROM src_postings QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY version_no DESC) = 1
)"""

DAILY_TOTALS = """(
    SELECT acct_id AS account_id, book_dt AS booked_on, ccy AS currency, count(*) AS posting_count,
           sum(amt)::DECIMAL(25,2) AS total_amount, NULL::VARCHAR AS review_note
    FROM src_postings GROUP BY acct_id, book_dt, ccy
)"""
