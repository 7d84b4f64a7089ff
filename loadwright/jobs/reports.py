"""Report tables, each loaded from a source query in a job spec."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.ledger import build_latest_postings_query
from loadwright.jobs.workspace import open_workspace, run_spec_and_read_table


def _build_recreate_table_step(
    step: int, table: str, columns_ddl: str, query: str
) -> dict[str, str]:
    """Build a step that drops, recreates and loads ``table``, so it exists even if the query returns no rows."""
    return {
        f"{step}-source": "ledger",
        f"{step}-target": "warehouse",
        f"{step}-target-table": table,
        f"{step}-pre-query-0": f"DROP TABLE IF EXISTS {table}",
        f"{step}-pre-query-1": f"CREATE TABLE {table} ({columns_ddl})",
        f"{step}-query": query,
    }


# Keep postings on the left side of both joins so adaptive query execution can split skewed account partitions.
WIDE_POSTINGS = {
    "process_id": "501",
    "0-id": "wide-postings",
    **_build_recreate_table_step(
        0,
        "wide_postings",
        """txn_id bigint, version_no int, acct_id bigint, book_dt date, amt decimal(15,2),
        holder_name string, segment_code string, branch_nm string, region_cd string""",
        """
        SELECT p.txn_id, p.version_no, p.acct_id, p.book_dt, p.amt,
               a.holder_name, a.segment_code, b.branch_nm, b.region_cd
        FROM src_postings p
        JOIN dw_accounts a ON a.account_id = p.acct_id
        LEFT JOIN branches b ON b.branch_cd = p.branch_cd
        """,
    ),
}

# Check for both pending and void postings in a single journal scan, leaving one row per account for the join.
PENDING_ACCOUNTS = {
    "process_id": "502",
    "0-id": "pending-accounts",
    **_build_recreate_table_step(
        0,
        "pending_accounts",
        "account_id bigint, holder_name string, segment_code string, credit_limit decimal(15,2)",
        """
        WITH pending_never_void AS (
            SELECT acct_id FROM src_postings WHERE status_cd IN ('PENDING', 'VOID')
            GROUP BY acct_id HAVING every(status_cd = 'PENDING')
        )
        SELECT account_id, holder_name, segment_code, credit_limit
        FROM dw_accounts a
        WHERE EXISTS (SELECT 1 FROM pending_never_void p WHERE p.acct_id = a.account_id)
        """,
    ),
}

# COUNT(DISTINCT) with ROLLUP would hold each account in memory once per group and level. Instead, sort each account's
# groups and tag each with the coarsest rollup level at which it is the account's first occurrence. The tag counts are
# additive, so the rollup reads at most four rows per group. Even the most skewed account has only one row per group.
SUBTOTALS = {
    "process_id": "503",
    "0-id": "posting-subtotals",
    **_build_recreate_table_step(
        0,
        "posting_subtotals",
        """detail_level int, ccy string, branch_cd string, booked_month date,
        posting_count bigint, account_count bigint, total_amount decimal(25,2)""",
        f"""
        WITH per_account AS (
            SELECT ccy, branch_cd, trunc(book_dt, 'month') AS booked_month, acct_id,
                   count(*) AS postings, sum(amt) AS total
            FROM ({build_latest_postings_query("ccy", "branch_cd", "book_dt", "acct_id", "amt")})
            GROUP BY ALL
        ),
        marked AS (
            SELECT *, CASE WHEN row_number() OVER in_order = 1 THEN 0
                           WHEN ccy IS DISTINCT FROM lag(ccy) OVER in_order THEN 1
                           WHEN branch_cd IS DISTINCT FROM lag(branch_cd) OVER in_order THEN 2
                           ELSE 3 END AS counts_from_level
            FROM per_account
            WINDOW in_order AS (PARTITION BY acct_id ORDER BY ccy, branch_cd, booked_month)
        ),
        per_group AS (
            SELECT ccy, branch_cd, booked_month, counts_from_level,
                   count(acct_id) AS accounts, sum(postings) AS postings, sum(total) AS total
            FROM marked
            GROUP BY ALL
        )
        SELECT 3 - bit_count(grouping_id()) AS detail_level, ccy, branch_cd, booked_month,
               sum(postings) AS posting_count,
               sum(if(counts_from_level <= 3 - bit_count(grouping_id()), accounts, 0)) AS account_count,
               sum(total) AS total_amount
        FROM per_group
        GROUP BY ROLLUP (ccy, branch_cd, booked_month)
        """,
    ),
}

# A window partitioned only by account would send the largest account to a single task. Instead, step 0 splits the
# rows into evenly sized range partitions (`sheet`) and step 1 windows within each. Row numbers and running totals
# carry over from earlier partitions, and the rows just before each partition are copied into it for the moving sum.
STATEMENTS = {
    "process_id": "504",
    "0-id": "account-statements",
    **_build_recreate_table_step(
        0,
        "statement_sheets",
        "sheet int, txn_id bigint, acct_id bigint, book_dt date, amt decimal(15,2)",
        f"""
        SELECT spark_partition_id() AS sheet, txn_id, acct_id, book_dt, amt
        FROM (
            SELECT /*+ REPARTITION_BY_RANGE(acct_id, undated, book_dt, txn_id) */ *, book_dt IS NULL AS undated
            FROM ({build_latest_postings_query("acct_id", "book_dt", "amt")})
            WHERE acct_id IS NOT NULL
        )
        """,
    ),
    **_build_recreate_table_step(
        1,
        "account_statements",
        """txn_id bigint, acct_id bigint, book_dt date, amt decimal(15,2), line_no bigint,
        previous_amt decimal(15,2), running_total decimal(25,2), moving_total decimal(25,2)""",
        """
        WITH brought_forward AS (
            SELECT acct_id, sheet,
                   sum(count(*)) OVER earlier AS lines_before, sum(sum(amt)) OVER earlier AS total_before
            FROM statement_sheets GROUP BY acct_id, sheet
            WINDOW earlier AS (PARTITION BY acct_id ORDER BY sheet ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ),
        from_the_end AS (
            SELECT *, row_number() OVER (
                PARTITION BY sheet ORDER BY acct_id DESC, book_dt DESC NULLS FIRST, txn_id DESC) AS place
            FROM statement_sheets
        ),
        with_repeats AS (
            SELECT sheet, txn_id, acct_id, book_dt, amt, true AS own FROM statement_sheets
            UNION ALL
            SELECT explode(sequence(sheet + 1, sheet + 6)), txn_id, acct_id, book_dt, amt, false
            FROM from_the_end WHERE place <= 6
        ),
        on_sheet AS (
            SELECT *,
                   count_if(own) OVER so_far AS line_no,
                   sum(if(own, amt, NULL)) OVER so_far AS running_total,
                   lag(amt) OVER in_order AS previous_amt,
                   sum(amt) OVER last_seven AS moving_total
            FROM with_repeats
            WINDOW in_order AS (PARTITION BY acct_id, sheet ORDER BY book_dt NULLS LAST, txn_id),
                   so_far AS (PARTITION BY acct_id, sheet ORDER BY book_dt NULLS LAST, txn_id ROWS UNBOUNDED PRECEDING),
                   last_seven AS (PARTITION BY acct_id, sheet ORDER BY book_dt NULLS LAST, txn_id ROWS 6 PRECEDING)
        )
        SELECT txn_id, acct_id, book_dt, amt, line_no + coalesce(lines_before, 0) AS line_no, previous_amt,
               coalesce(running_total, 0) + coalesce(total_before, 0) AS running_total,
               coalesce(moving_total, 0) AS moving_total
        FROM on_sheet
        LEFT JOIN (SELECT * FROM brought_forward WHERE lines_before > 0) USING (acct_id, sheet)
        WHERE own
        """,
    ),
}

# Aggregate the union to compute the intersection and both set differences in a single shuffle.
ACCOUNT_DAYS = {
    "process_id": "505",
    "0-id": "account-days",
    **_build_recreate_table_step(
        0,
        "account_days",
        "account_id bigint, booked_on date, found_in string",
        """
        SELECT account_id, booked_on,
               CASE WHEN every(in_source) THEN 'source' WHEN some(in_source) THEN 'both' ELSE 'target' END AS found_in
        FROM (
            SELECT acct_id AS account_id, book_dt AS booked_on, true AS in_source FROM src_postings
            UNION ALL
            SELECT account_id, booked_on, false FROM dw_balances
        )
        GROUP BY account_id, booked_on
        """,
    ),
}

# Apply the limit before ranking so only 100 rows reach the single-partition window.
LARGEST_POSTINGS = {
    "process_id": "506",
    "0-id": "largest-postings",
    **_build_recreate_table_step(
        0,
        "largest_postings",
        "place int, txn_id bigint, acct_id bigint, amt decimal(15,2), ccy string",
        f"""
        SELECT row_number() OVER (ORDER BY amt DESC, txn_id) AS place, *
        FROM (
            SELECT * FROM ({build_latest_postings_query("acct_id", "amt", "ccy")})
            WHERE amt IS NOT NULL ORDER BY amt DESC, txn_id LIMIT 100
        )
        """,
    ),
}

# HyperLogLog sketches with 2^15 buckets have a typical error of 0.6%; the quantiles' rank error is at most 0.05%.
LEDGER_PROFILE = {
    "process_id": "507",
    "0-id": "ledger-profile",
    **_build_recreate_table_step(
        0,
        "ledger_profile",
        """ledger_no int, row_count bigint, null_amounts bigint, approx_postings bigint,
        approx_accounts bigint, median_amt decimal(15,2), p99_amt decimal(15,2)""",
        """
        SELECT * EXCEPT (quantiles), quantiles[0] AS median_amt, quantiles[1] AS p99_amt
        FROM (
            SELECT ledger_no, count(*) AS row_count, count_if(amt IS NULL) AS null_amounts,
                   hll_sketch_estimate(hll_sketch_agg(txn_id, 15)) AS approx_postings,
                   hll_sketch_estimate(hll_sketch_agg(acct_id, 15)) AS approx_accounts,
                   percentile_approx(amt, array(0.5, 0.99), 2000) AS quantiles
            FROM src_postings GROUP BY ledger_no
        )
        """,
    ),
}


def wide_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return postings for known accounts, enriched with holder, segment, branch name and region.

    Denormalizing at load time avoids repeating the joins in every report.
    """
    loader = open_workspace(spark, data_dir, "src_postings", "dw_accounts", "branches")
    return run_spec_and_read_table(loader, WIDE_POSTINGS, "wide_postings")


def pending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return accounts with at least one pending posting and no void postings.

    Open items on these accounts can be followed up without checking for cancellations.
    """
    loader = open_workspace(spark, data_dir, "src_postings", "dw_accounts")
    return run_spec_and_read_table(loader, PENDING_ACCOUNTS, "pending_accounts")


def subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return posting counts, distinct account counts and total amounts by currency, branch and month.

    Every rollup level is stored because distinct counts are not additive.
    """
    return run_spec_and_read_table(
        open_workspace(spark, data_dir, "src_postings"), SUBTOTALS, "posting_subtotals"
    )


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each account's postings as ordered statement lines.

    Each row includes its line number, the previous amount, the running balance and a seven-row moving sum.
    """
    return run_spec_and_read_table(
        open_workspace(spark, data_dir, "src_postings"),
        STATEMENTS,
        "account_statements",
    )


def account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each (account, date) pair and whether it appears in the journal, the balances or both.

    A pair found on only one side indicates a missing or orphaned balance.
    """
    loader = open_workspace(spark, data_dir, "src_postings", "dw_balances")
    return run_spec_and_read_table(loader, ACCOUNT_DAYS, "account_days")


def largest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the top 100 postings by amount.

    Errors in these postings would be the most costly.
    """
    return run_spec_and_read_table(
        open_workspace(spark, data_dir, "src_postings"),
        LARGEST_POSTINGS,
        "largest_postings",
    )


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each ledger's row count, approximate distinct postings and accounts, and amount quantiles.

    This needs one scan and no large shuffle, so it is cheap enough to run before sizing any load.
    """
    return run_spec_and_read_table(
        open_workspace(spark, data_dir, "src_postings"),
        LEDGER_PROFILE,
        "ledger_profile",
    )
