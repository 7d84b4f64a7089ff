"""Tests for the posting subtotals report, using synthetic data."""

from datetime import date

from pyspark.sql import DataFrame

from loadwright.jobs import reports
from tests.helpers import session_settings

POSTING_SCHEMA = "txn_id long, version_no int, acct_id long, ccy string, branch_cd string, book_dt date, amt decimal(15,2)"
JANUARY = date(2025, 1, 9)
FEBRUARY = date(2025, 2, 9)


def count_expanded_rows(df: DataFrame) -> int:
    """Count the rows output by the plan's Expand (rollup) nodes. The query must have already run with AQE disabled."""
    row_count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Expand":
            row_count += node.metrics().apply("numOutputRows").value()
    return row_count


def test_rollup_scales_with_group_count_not_account_count(spark, lake):
    postings_df = spark.sql("""
        SELECT id AS txn_id, 1 AS version_no, id DIV 2 AS acct_id, 'EUR' AS ccy, string(id % 2) AS branch_cd,
               DATE '2025-01-09' AS book_dt, 1.00 AS amt
        FROM range(10000)
    """)
    lake.save("src_postings", postings_df)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        subtotals_df = lake.query(reports.SUBTOTALS["0-query"])
        counts = sorted(
            (row.detail_level, row.posting_count, row.account_count)
            for row in subtotals_df.collect()
        )
    assert counts == [
        (0, 10_000, 5000),
        (1, 10_000, 5000),
        *[(2, 5000, 5000)] * 2,
        *[(3, 5000, 5000)] * 2,
    ]
    assert count_expanded_rows(subtotals_df) == 8
