"""DuckDB reference queries that define the expected results of the ``balances`` jobs."""

from loadwright.jobs.ledger_sql import DAILY_TOTALS

AFTER_UPSERTING_DAILY_TOTALS = f"""
    SELECT account_id, booked_on, currency, coalesce(t.posting_count, b.posting_count) AS posting_count,
           if(t.posting_count IS NULL, b.total_amount, t.total_amount) AS total_amount, b.review_note
    FROM dw_balances b FULL JOIN {DAILY_TOTALS} t USING (account_id, booked_on, currency)
"""

AFTER_APPENDING_CURRENCY_TOTALS = """
    SELECT * FROM dw_balances
    UNION ALL
    SELECT NULL, book_dt, ccy, count(*), sum(amt)::DECIMAL(25,2), NULL FROM src_postings GROUP BY book_dt, ccy
"""
