"""Jobs that load the account dimension and the tables that depend on it."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.ledger import ACCOUNT_MAP, build_latest_postings_query
from loadwright.jobs.workspace import (
    open_workspace,
    read_table,
    run_spec_and_read_table,
)
from loadwright.operators.comparison import preview_upsert
from loadwright.operators.graphs import flatten_hierarchy
from loadwright.operators.history import build_validity_periods
from loadwright.plans.spec import fields_to_members
from loadwright.scratch import Scratch

_ACCOUNTS_BASE_SPEC = {
    "0-source": "ledger",
    "0-target": "warehouse",
    "0-target-table": "dw_accounts",
}

UPSERT_CHANGES = {
    "process_id": "301",
    "0-id": "upsert-accounts",
    **_ACCOUNTS_BASE_SPEC,
    "0-mode": "upsert",
    "0-order-by": "extract_seq",
    "0-query": "SELECT * FROM src_accounts",
    **fields_to_members(0, ACCOUNT_MAP),
}

# These two specs use ANTI JOIN because Spark would push NOT EXISTS below the aggregate that deduplicates hot keys.
APPEND_NEW = {
    "process_id": "302",
    "0-id": "append-new-accounts",
    **_ACCOUNTS_BASE_SPEC,
    "0-query": """
        SELECT latest.*
        FROM (
            SELECT acct_id, max_by(struct(*), extract_seq) AS latest
            FROM src_accounts WHERE acct_id IS NOT NULL GROUP BY acct_id
        )
        ANTI JOIN dw_accounts ON account_id = acct_id
    """,
    **fields_to_members(0, ACCOUNT_MAP),
}

LOAD_STAR = {
    "process_id": "303",
    "0-id": "load-posting-facts",
    **_ACCOUNTS_BASE_SPEC,
    "0-query": f"""
        SELECT acct_id AS account_id, 'UNKNOWN' AS segment_code
        FROM (SELECT DISTINCT acct_id FROM ({build_latest_postings_query("acct_id")}) WHERE acct_id IS NOT NULL)
        ANTI JOIN dw_accounts ON account_id = acct_id
    """,
    "1-source": "ledger",
    "1-target": "warehouse",
    "1-target-table": "posting_facts",
    "1-pre-query-0": "CREATE TABLE posting_facts (txn_id bigint, book_dt date, amt decimal(15,2), account_sk bigint)",
    "1-query": f"""
        SELECT p.txn_id, p.book_dt, p.amt, a.account_sk
        FROM ({build_latest_postings_query("acct_id", "book_dt", "amt")}) p
        LEFT JOIN dw_accounts a ON a.account_id = p.acct_id
    """,
}


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change extract in arrival order and return dw_accounts.

    Each account is updated to its latest state, preserving its steward note and the surrogate key
    that fact rows reference.
    """
    loader = open_workspace(spark, data_dir, "src_accounts", "dw_accounts")
    return run_spec_and_read_table(loader, UPSERT_CHANGES, "dw_accounts")


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action that ``upsert_changes`` would take for each row of the extract.

    This is a dry run, so a suspect extract can be reviewed before it overwrites any data.
    """
    changes_df = read_table(spark, data_dir, "src_accounts").selectExpr(
        "extract_seq", *ACCOUNT_MAP.select_list()
    )
    return preview_upsert(
        read_table(spark, data_dir, "dw_accounts"),
        changes_df,
        ACCOUNT_MAP.keys,
        "extract_seq",
    )


def append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest state of each account missing from dw_accounts and return that table.

    The table generates the surrogate keys for new rows, so they can't collide with existing keys.
    """
    loader = open_workspace(spark, data_dir, "src_accounts", "dw_accounts")
    return run_spec_and_read_table(loader, APPEND_NEW, "dw_accounts")


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posting facts with account surrogate keys and return them joined to the account dimension.

    Placeholder rows are inserted first for accounts missing from the dimension, so late-arriving
    accounts don't cause postings to be delayed or dropped.
    """
    loader = open_workspace(spark, data_dir, "src_postings", "dw_accounts")
    loader.run(LOAD_STAR).or_raise()
    return loader.lake.query("""
        SELECT f.*, a.account_id, a.segment_code
        FROM posting_facts f LEFT JOIN dw_accounts a ON a.account_sk = f.account_sk
    """)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the SCD Type 2 history of each account's segment, branch and credit limit.

    The validity periods support point-in-time reporting.
    """
    lake = open_workspace(spark, data_dir, "src_accounts").lake
    changes_df = lake.read("src_accounts").selectExpr(
        "extract_seq", "changed_ts", *ACCOUNT_MAP.select_list()
    )
    tracked_cols = ["segment_code", "branch_code", "credit_limit"]
    with Scratch(spark) as scratch:
        periods_df = build_validity_periods(
            changes_df,
            ["account_id"],
            "changed_ts",
            "extract_seq",
            tracked_cols,
            scratch,
        )
        return lake.save("account_history", periods_df)


def load_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each account's root account and depth, or the reason it has no root.

    Rollups by account group can then use a simple join instead of a recursive query.
    """
    lake = open_workspace(spark, data_dir, "dw_accounts").lake
    with Scratch(spark) as scratch:
        hierarchy_df = flatten_hierarchy(
            lake.read("dw_accounts"), "account_id", "parent_account_id", scratch
        )
        return lake.save(
            "account_hierarchy",
            hierarchy_df.toDF("account_id", "root_account_id", "depth", "outcome"),
        )
