"""Jobs that load daily totals into the warehouse's balances table."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.ledger import BALANCE_MAP, build_daily_totals_query
from loadwright.jobs.workspace import open_workspace, run_spec_and_read_table
from loadwright.plans.spec import fields_to_members

_BALANCES_BASE_SPEC = {
    "0-source": "ledger",
    "0-target": "warehouse",
    "0-target-table": "dw_balances",
}

UPSERT_DAILY_TOTALS = {
    "process_id": "201",
    "0-id": "upsert-daily-totals",
    **_BALANCES_BASE_SPEC,
    "0-mode": "upsert",
    "0-query": build_daily_totals_query(),
    **fields_to_members(0, BALANCE_MAP),
}

APPEND_CURRENCY_TOTALS = {
    "process_id": "202",
    "0-id": "append-currency-totals",
    **_BALANCES_BASE_SPEC,
    "0-query": """
        SELECT sum(amt) AS TOTAL_AMOUNT, ccy AS Currency, count(*) AS POSTING_COUNT, book_dt AS Booked_On
        FROM src_postings GROUP BY ccy, book_dt
    """,
}


def _run_balances_spec(spark: SparkSession, data_dir: str, spec: dict) -> DataFrame:
    return run_spec_and_read_table(
        open_workspace(spark, data_dir, "src_postings", "dw_balances"),
        spec,
        "dw_balances",
    )


def upsert_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed totals by account, day and currency and return dw_balances.

    Unlike a full reload, this preserves the review notes on existing rows.
    """
    return _run_balances_spec(spark, data_dir, UPSERT_DAILY_TOTALS)


def append_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append totals per currency and day and return dw_balances.

    The spec needs no field map because columns are matched by name, regardless of order and case.
    """
    return _run_balances_spec(spark, data_dir, APPEND_CURRENCY_TOTALS)
