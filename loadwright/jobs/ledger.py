"""Field mappings and queries from the ledger extracts (``src_*``) to the warehouse tables (``dw_*``)."""

from loadwright.operators.field_map import Field, FieldMap

# Maps src_postings to dw_postings. The source column memo and the target column load_note are unmapped.
POSTING_MAP = FieldMap(
    [
        Field("txn_id", "posting_id", "INTEGER"),
        Field("version_no", "revision", "INTEGER"),
        Field("acct_id", "account_id", "INTEGER"),
        Field("branch_cd", "branch_code"),
        Field("ledger_no", "ledger", "INTEGER"),
        Field("book_dt", "booked_on", "DATE"),
        Field("amt", "amount", "NUMERIC"),
        Field("ccy", "currency"),
        Field("tax_rate", "tax_rate", "NUMERIC"),
        Field("status_cd", "status_code"),
        Field("changed_ts", "changed_at", "DATE"),
    ]
)

# Maps src_accounts to dw_accounts. The target auto-increments account_sk; steward_note is set manually.
ACCOUNT_MAP = FieldMap(
    [
        Field("acct_id", "account_id", "INTEGER", key=True),
        Field("extract_seq", "account_sk", "INTEGER", auto_increment=True),
        Field("holder_nm", "holder_name"),
        Field("segment_cd", "segment_code"),
        Field("branch_cd", "branch_code"),
        Field("parent_acct_id", "parent_account_id", "INTEGER"),
        Field("credit_lim", "credit_limit", "NUMERIC"),
    ]
)

# Maps the columns selected by ``build_daily_totals_query`` to dw_balances, whose review_note is set manually.
BALANCE_MAP = FieldMap(
    [
        Field("acct_id", "account_id", "INTEGER", key=True),
        Field("book_dt", "booked_on", "DATE", key=True),
        Field("ccy", "currency", key=True),
        Field("postings", "posting_count", "INTEGER"),
        Field("total", "total_amount", "NUMERIC"),
    ]
)

# Deduplicates posting versions. DISTINCT suffices because rows with the same txn_id and version_no are identical.
DISTINCT_POSTINGS = f"SELECT DISTINCT {', '.join(field.source for field in POSTING_MAP.fields)} FROM src_postings"


def build_daily_totals_query(condition: str = "true") -> str:
    """Build a query that counts and sums source postings matching ``condition`` by account, day and currency."""
    return f"""
        SELECT acct_id, book_dt, ccy, count(*) AS postings, sum(amt) AS total
        FROM src_postings WHERE {condition}
        GROUP BY acct_id, book_dt, ccy
    """


def build_latest_postings_query(*columns: str) -> str:
    """Build a query that selects txn_id and ``columns`` from the latest version of each posting."""
    latest_expr = f"max_by(struct({', '.join(columns)}), version_no)"
    return f"SELECT txn_id, latest.* FROM (SELECT txn_id, {latest_expr} AS latest FROM src_postings GROUP BY txn_id)"
