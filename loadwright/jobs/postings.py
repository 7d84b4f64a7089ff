"""Load strategies for keeping warehouse postings in sync with the ledger's journal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from loadwright.jobs.ledger import DISTINCT_POSTINGS, POSTING_MAP
from loadwright.jobs.workspace import (
    open_workspace,
    read_table,
    run_spec_and_read_table,
)
from loadwright.loader import Loader
from loadwright.operators.comparison import reconcile
from loadwright.operators.field_map import Field, FieldMap
from loadwright.operators.keys import range_partition_expr
from loadwright.plans.spec import fields_to_members
from loadwright.scratch import Scratch
from loadwright.sources.files import write_slices
from loadwright.streaming.loads import append_continuously, upsert_continuously
from loadwright.streaming.tallies import SLICE_COLUMN

# Posting IDs per partition of a streaming target table. This should roughly match the micro-batch size.
IDS_PER_RANGE = 1 << 16

_VERSION_KEY_COLUMNS = ("posting_id", "revision")
_MONTH_EXPR_TEMPLATE = "coalesce(date_format({day}, 'yyyy-MM'), 'none')"
_MONTHLY_POSTING_MAP = FieldMap(
    [
        *POSTING_MAP.fields,
        Field(_MONTH_EXPR_TEMPLATE.format(day="book_dt"), "booked_month"),
    ]
)
_POSTINGS_BASE_SPEC = {
    "0-source": "ledger",
    "0-target": "warehouse",
    "0-target-table": "dw_postings",
}

APPEND_ALL = {
    "process_id": "101",
    "0-id": "append-postings",
    **_POSTINGS_BASE_SPEC,
    "0-target-table": "warehouse_db.dw_postings",
    "0-query": "SELECT * FROM src_postings",
    **fields_to_members(0, POSTING_MAP),
}

RELOAD_LEDGER_DAY = {
    "process_id": "102",
    "0-id": "reload-ledger-day",
    **_POSTINGS_BASE_SPEC,
    "0-mode": "replace",
    "0-query": "SELECT * FROM src_postings WHERE ledger_no = 1 AND book_dt = DATE '2025-01-31'",
    **fields_to_members(0, POSTING_MAP.keyed_by("posting_id", "ledger", "booked_on")),
    "0-parameter-ledger": 1,
    "0-parameter-booked_on": "31/01/2025",
    "0-parameter-format": "DD/MM/YYYY",
    "0-parameter-currency": "EUR",
}

# Slice keys are deduplicated as structs so that a skewed slice can be split; see ``operators.merge``.
RELOAD_CORRECTED_DAYS = {
    "process_id": "103",
    "0-id": "reload-corrected-days",
    **_POSTINGS_BASE_SPEC,
    "0-mode": "replace-slices",
    "0-query": """
        SELECT * FROM src_postings
        WHERE (acct_id, book_dt) IN (
            SELECT slice.* FROM (SELECT DISTINCT (acct_id, book_dt) AS slice FROM src_postings WHERE version_no > 1)
        )
    """,
    **fields_to_members(0, POSTING_MAP.keyed_by("account_id", "booked_on")),
}

REFRESH = {
    "process_id": "104",
    "0-id": "refresh-postings",
    **_POSTINGS_BASE_SPEC,
    "0-mode": "overwrite",
    "0-query": DISTINCT_POSTINGS,
    **fields_to_members(0, POSTING_MAP),
}

APPEND_CHANGED = {
    "process_id": "105",
    "0-id": "append-changed-postings",
    **_POSTINGS_BASE_SPEC,
    "0-newer-than": "changed_at",
    "0-query": DISTINCT_POSTINGS,
    **fields_to_members(0, POSTING_MAP),
}

APPEND_MISSING = {
    "process_id": "106",
    "0-id": "append-missing-postings",
    **_POSTINGS_BASE_SPEC,
    "0-mode": "insert-missing",
    "0-query": "SELECT * FROM src_postings",
    **fields_to_members(0, POSTING_MAP.keyed_by(*_VERSION_KEY_COLUMNS)),
}

# The table is partitioned by step 1's replace key, so that step doesn't read or write other ledgers.
RELOAD_LEDGER_PARTITION = {
    "process_id": "107",
    "0-id": "reload-ledger-partition",
    "0-source": "warehouse",
    "0-target": "warehouse",
    "0-target-table": "postings_by_ledger",
    "0-pre-query-0": """
        CREATE TABLE IF NOT EXISTS postings_by_ledger USING parquet PARTITIONED BY (ledger)
        AS SELECT * FROM dw_postings WHERE false
    """,
    "0-mode": "overwrite",
    "0-query": "SELECT * FROM dw_postings",
    "1-source": "ledger",
    "1-target": "warehouse",
    "1-target-table": "postings_by_ledger",
    "1-mode": "replace",
    "1-query": "SELECT * FROM src_postings WHERE ledger_no = 2",
    **fields_to_members(1, POSTING_MAP.keyed_by("ledger")),
    "1-parameter-ledger": 2,
}

# Only key fields that have a parameter become delete predicates, so posting_id and status_code are ignored.
_DELETE_KEY = POSTING_MAP.keyed_by(
    "currency", "ledger", "tax_rate", "booked_on", "posting_id"
)
_DELETE_PARAMETERS = {
    "currency": "EUR",
    "ledger": "1",
    "tax_rate": "0.25",
    "booked_on": "01-31-2025",
    "format": "MM-DD-YYYY",
    "status_code": "VOID",
}


def _run_postings_spec(spark: SparkSession, data_dir: str, spec: dict) -> DataFrame:
    return run_spec_and_read_table(
        open_workspace(spark, data_dir, "src_postings", "dw_postings"),
        spec,
        "dw_postings",
    )


def append_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full journal to dw_postings and return that table.

    Use this for extracts that contain only new rows. There is no key matching, so duplicates and
    postings already in the table are appended too.
    """
    return _run_postings_spec(spark, data_dir, APPEND_ALL)


def reload_ledger_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload ledger 1's rows for 31 January 2025 from the journal and return dw_postings.

    Use this to repair a day that was loaded incorrectly. The reload is idempotent.
    """
    return _run_postings_spec(spark, data_dir, RELOAD_LEDGER_DAY)


def reload_corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every (account, day) slice that has a correction in the journal and return dw_postings.

    A single join avoids running a separate replace job for each of the many slices.
    """
    return _run_postings_spec(spark, data_dir, RELOAD_CORRECTED_DAYS)


def reload_ledger_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy dw_postings to a table partitioned by ledger, reload ledger 2 from the journal and return the table.

    Use this layout for tables that are too large to rewrite: the reload overwrites only one
    partition.
    """
    loader = open_workspace(spark, data_dir, "src_postings", "dw_postings")
    return run_spec_and_read_table(
        loader, RELOAD_LEDGER_PARTITION, "postings_by_ledger"
    )


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite dw_postings with the deduplicated posting versions and return it.

    Use a full refresh when the target has drifted too far from its source to repair incrementally.
    """
    return _run_postings_spec(spark, data_dir, REFRESH)


def append_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows newer than the latest changed_at in dw_postings and return that table.

    The high-water mark comes from the target table, so frequent runs stay cheap and need no separate
    state. Late-arriving rows are missed; ``append_missing`` backfills those.
    """
    return _run_postings_spec(spark, data_dir, APPEND_CHANGED)


def append_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the posting versions missing from dw_postings and return that table.

    This repairs missed or partial loads without modifying existing rows.
    """
    return _run_postings_spec(spark, data_dir, APPEND_MISSING)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete ledger 1's EUR postings for 31 January 2025 with a 25% tax rate and return dw_postings.

    This runs only the delete phase of a replace, removing a slice without reloading it.
    """
    lake = open_workspace(spark, data_dir, "dw_postings").lake
    lake.table("dw_postings").delete_by_key(
        _DELETE_KEY.delete_conditions(_DELETE_PARAMETERS)
    )
    return lake.read("dw_postings")


def reconcile_with_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a report of missing, duplicated, stale and orphaned posting versions.

    The report shows which repair dw_postings needs, if any.
    """
    lake = open_workspace(spark, data_dir, "src_postings", "dw_postings").lake
    journal_df = POSTING_MAP.apply(lake.read("src_postings"))
    return lake.save(
        "findings",
        reconcile(journal_df, lake.read("dw_postings"), _VERSION_KEY_COLUMNS),
    )


def reload_month_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dw_postings as Parquet partitioned by month, reload February 2025 and return all rows.

    This suits consumers that read files directly rather than catalog tables. The partitions for other
    months are left unchanged.
    """
    month_col = expr(_MONTH_EXPR_TEMPLATE.format(day="booked_on"))
    existing_df = read_table(spark, data_dir, "dw_postings").withColumn(
        "booked_month", month_col
    )
    journal_df = _MONTHLY_POSTING_MAP.apply(read_table(spark, data_dir, "src_postings"))
    february_df = journal_df.where(
        "booked_on BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'"
    )

    output_dir = Scratch(spark, "postings-by-month").path
    write_slices(existing_df, output_dir, "booked_month")
    write_slices(february_df.to(existing_df.schema), output_dir, "booked_month")
    return spark.read.schema(existing_df.schema).parquet(output_dir)


def follow_versions(
    loader: Loader,
    journal_stream: DataFrame,
    every_minutes: float | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Append a stream of journal rows to posting_versions, deduplicating by posting ID and revision.

    The table is range-partitioned by ID, so each micro-batch reads keys only from the partitions it touches.
    """
    versions_stream = _build_range_partitioned_map(ids_per_range).apply(journal_stream)
    loader.lake.table("posting_versions").ensure(versions_stream.schema, [SLICE_COLUMN])
    key_columns = [*_VERSION_KEY_COLUMNS, SLICE_COLUMN]
    return append_continuously(
        loader,
        versions_stream,
        "posting_versions",
        key_columns,
        every_minutes=every_minutes,
    )


def follow_latest_versions(
    loader: Loader,
    journal_stream: DataFrame,
    every_minutes: float | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Upsert a stream of journal rows into current_postings, keeping the latest version of each posting.

    The table is range-partitioned by ID. Each micro-batch appends new postings and rewrites only the
    partitions in which an existing posting receives a higher revision.
    """
    field_map = _build_range_partitioned_map(ids_per_range).keyed_by(
        "posting_id", SLICE_COLUMN
    )
    loader.lake.table("current_postings").ensure(
        field_map.apply(journal_stream).schema, [SLICE_COLUMN]
    )
    return upsert_continuously(
        loader,
        journal_stream,
        "current_postings",
        field_map,
        "revision",
        every_minutes=every_minutes,
    )


def _build_range_partitioned_map(ids_per_range: int) -> FieldMap:
    return FieldMap(
        [
            *POSTING_MAP.fields,
            Field(range_partition_expr("txn_id", ids_per_range), SLICE_COLUMN),
        ]
    )
