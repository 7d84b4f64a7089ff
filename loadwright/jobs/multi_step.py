"""Multi-step jobs and jobs with pre- and post-load SQL statements."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.ledger import (
    BALANCE_MAP,
    POSTING_MAP,
    build_daily_totals_query,
    build_latest_postings_query,
)
from loadwright.jobs.workspace import (
    LAKE_PROFILES,
    POSTINGS_BY_LEDGER,
    read_in_source_column_order,
    open_workspace,
    run_spec_and_read_table,
)
from loadwright.operators.field_map import Field, FieldMap
from loadwright.plans.spec import fields_to_members

_logger = logging.getLogger(__name__)


def _build_step_spec(
    step: int, target_table: str, source: str = "ledger"
) -> dict[str, str]:
    return {
        f"{step}-source": source,
        f"{step}-target": "warehouse",
        f"{step}-target-table": target_table,
    }


CLOSE_MARCH = {
    "process_id": "401",
    "0-id": "close-march",
    **_build_step_spec(0, "dw_postings"),
    "0-query": "SELECT * FROM src_postings WHERE book_dt BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'",
    **fields_to_members(0, POSTING_MAP),
    **_build_step_spec(1, "dw_balances", source="warehouse"),
    "1-mode": "replace",
    "1-query": """
        SELECT account_id, booked_on, currency, count(*) AS posting_count, sum(amount) AS total_amount
        FROM dw_postings WHERE currency = 'EUR'
        GROUP BY account_id, booked_on, currency
    """,
    **fields_to_members(1, FieldMap([Field("currency", "currency", key=True)])),
    "1-parameter-currency": "EUR",
    # There is no step 2, so the job ends before reaching this step.
    **_build_step_spec(3, "dw_balances", source="warehouse"),
    "3-query": "SELECT * FROM dw_balances WHERE 1 = 0",
    "3-post-query-0": "DELETE FROM dw_balances",
}

HOLD_VOIDED = {
    "process_id": "402",
    "0-id": "hold-voided",
    **_build_step_spec(0, "dw_postings"),
    "0-query": "SELECT * FROM src_postings",
    **fields_to_members(0, POSTING_MAP),
    **_build_step_spec(1, "dw_postings"),
    "1-pre-query-0": "UPDATE dw_postings SET load_note = 'held' WHERE status_code = 'VOID'",
    "1-query": "SELECT * FROM src_reversals",
    "1-post-query-0": "DELETE FROM dw_postings",
    **_build_step_spec(2, "dw_postings", source="warehouse"),
    "2-pre-query-0": "DELETE FROM dw_postings",
    "2-query": "SELECT * FROM dw_postings",
}

RENEW_PENDING = {
    "process_id": "403",
    "0-id": "renew-pending",
    **_build_step_spec(0, "dw_postings"),
    "0-pre-query-0": """
        UPDATE dw_postings SET status_code = 'EXPIRED'
        WHERE status_code = 'PENDING' AND booked_on < DATE '2025-02-01'
    """,
    "0-pre-query-1": "DELETE FROM dw_postings WHERE status_code = 'PENDING'",
    # An empty statement terminates the list, so later statements are skipped.
    "0-pre-query-2": "",
    "0-pre-query-3": "DELETE FROM dw_postings",
    "0-query": "SELECT * FROM src_postings WHERE status_cd = 'PENDING' AND book_dt >= DATE '2025-02-01'",
    **fields_to_members(0, POSTING_MAP),
}

PUBLISH_LATEST = {
    "process_id": "404",
    "0-id": "publish-latest",
    **_build_step_spec(0, "stg_postings"),
    "0-pre-query-0": """
        CREATE TABLE IF NOT EXISTS stg_postings (
            posting_id bigint, revision int, account_id bigint, branch_code string, ledger int,
            booked_on date, amount decimal(15,2), currency string, tax_rate double, status_code string,
            changed_at timestamp_ntz)
    """,
    "0-query": build_latest_postings_query(
        *(field.source for field in POSTING_MAP.fields if field.source != "txn_id")
    ),
    **fields_to_members(0, POSTING_MAP),
    "0-post-query-0": """
        DELETE FROM dw_postings d WHERE EXISTS (SELECT 1 FROM stg_postings s WHERE s.posting_id = d.posting_id)
    """,
    "0-post-query-1": "INSERT INTO dw_postings SELECT *, NULL FROM stg_postings",
    "0-post-query-2": "TRUNCATE TABLE stg_postings",
}

RELOAD_FROM_EMPTY_EXTRACT = {
    "process_id": "405",
    "0-id": "reload-from-empty-extract",
    **_build_step_spec(0, "dw_postings"),
    "0-mode": "replace",
    "0-query": "SELECT * FROM src_postings WHERE 1 = 0",
    **fields_to_members(0, POSTING_MAP.keyed_by("ledger")),
    "0-parameter-ledger": 1,
    "0-post-query-0": "UPDATE dw_postings SET load_note = 'no new rows' WHERE ledger = 1",
}

FAN_OUT = {
    "process_id": "406",
    "0-id": "fan-out",
    **_build_step_spec(0, "posting_archive"),
    "0-query": "SELECT * FROM src_postings",
    **fields_to_members(0, POSTING_MAP),
    **_build_step_spec(1, "dw_postings"),
    "1-mode": "replace",
    "1-query": "SELECT * FROM src_postings WHERE ledger_no = 2",
    **fields_to_members(1, POSTING_MAP.keyed_by("ledger")),
    "1-parameter-ledger": 2,
    **_build_step_spec(2, "dw_balances"),
    "2-mode": "replace",
    "2-query": build_daily_totals_query("ccy = 'USD'"),
    **fields_to_members(2, BALANCE_MAP),
    "2-parameter-currency": "USD",
    **_build_step_spec(3, "dw_postings"),
    "3-mode": "replace",
    "3-query": "SELECT * FROM src_postings WHERE ledger_no = 3 AND 1 = 0",
    **fields_to_members(3, POSTING_MAP.keyed_by("ledger")),
    "3-parameter-ledger": 3,
}


def _build_change_feed_step(
    step: int, origin: str, **source_exprs: str
) -> dict[str, object]:
    """Build a step that appends ``src_<origin>`` to the change feed.

    ``source_exprs`` maps each additional target column to its source expression.
    """
    source_exprs = {"origin": f"'{origin}'", "branch_code": "branch_cd", **source_exprs}
    field_map = FieldMap(
        [Field(source, target) for target, source in source_exprs.items()]
    )
    return {
        **_build_step_spec(step, "change_feed"),
        f"{step}-query": f"SELECT * FROM src_{origin}",
        **fields_to_members(step, field_map),
    }


FAN_IN = {
    "process_id": "407",
    "0-id": "fan-in",
    "0-pre-query-0": """
        CREATE TABLE IF NOT EXISTS change_feed (
            origin string, source_id bigint, account_id bigint, branch_code string,
            changed_at timestamp_ntz, description string)
    """,
    **_build_change_feed_step(
        0,
        "postings",
        source_id="txn_id",
        account_id="acct_id",
        changed_at="changed_ts",
        description="memo",
    ),
    **_build_change_feed_step(
        1,
        "accounts",
        source_id="extract_seq",
        account_id="acct_id",
        changed_at="changed_ts",
    ),
    **_build_change_feed_step(
        2, "invoices", source_id="line_seq", description="remark"
    ),
}


def close_march(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the March postings, rebuild the EUR balances and return dw_balances.

    Both steps run in one job because the second reads the output of the first.
    """
    loader = open_workspace(
        spark, data_dir, "src_postings", "dw_postings", "dw_balances"
    )
    return run_spec_and_read_table(loader, CLOSE_MARCH, "dw_balances")


def hold_voided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job whose second step fails on a missing source table and return dw_postings.

    This demonstrates failure handling: the error is logged, earlier writes are not rolled back and
    the remaining work is skipped.
    """
    loader = open_workspace(
        spark,
        data_dir,
        "src_postings",
        "dw_postings",
        settings=LAKE_PROFILES | POSTINGS_BY_LEDGER,
    )
    outcome = loader.run(HOLD_VOIDED)
    if outcome.error is not None:
        _logger.warning(
            "process %s failed in step %d: %s",
            outcome.process_id,
            len(outcome.steps),
            outcome.error,
        )
    return read_in_source_column_order(loader, "dw_postings")


def renew_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old pending rows, reload the other pending rows from the journal and return dw_postings.

    Pre-load statements handle the delete when key equality alone can't select the rows to replace.
    """
    loader = open_workspace(
        spark,
        data_dir,
        "src_postings",
        "dw_postings",
        settings=LAKE_PROFILES | POSTINGS_BY_LEDGER,
    )
    loader.run(RENEW_PENDING).or_raise()
    return read_in_source_column_order(loader, "dw_postings")


def publish_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each posting's latest version, publish it with post-load statements and return dw_postings.

    The target table isn't modified until the full extract is staged.
    """
    loader = open_workspace(spark, data_dir, "src_postings", "dw_postings")
    return run_spec_and_read_table(loader, PUBLISH_LATEST, "dw_postings")


def reload_from_empty_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a ledger from an empty extract and return dw_postings.

    An empty extract more often means an outage than an empty ledger, so nothing is deleted. The post-load
    statement still runs and sets load_note.
    """
    loader = open_workspace(spark, data_dir, "src_postings", "dw_postings")
    return run_spec_and_read_table(loader, RELOAD_FROM_EMPTY_EXTRACT, "dw_postings")


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three targets from the journal and return each step's before, fetched, deleted and after row counts.

    The counts must reconcile, confirming that no step dropped or duplicated rows.
    """
    loader = open_workspace(
        spark, data_dir, "src_postings", "dw_postings", "dw_balances"
    )
    step_results = loader.run(FAN_OUT, count_targets=True).or_raise().steps
    report_df = spark.createDataFrame(
        pa.Table.from_pylist([step._asdict() for step in step_results])
    )
    return report_df.withColumn("step", report_df["step"].cast("int"))


def fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings, account changes and invoice lines into one table and return it.

    Each source has its own field map, so downstream consumers see a single schema.
    """
    loader = open_workspace(
        spark, data_dir, "src_postings", "src_accounts", "src_invoices"
    )
    return run_spec_and_read_table(loader, FAN_IN, "change_feed")
