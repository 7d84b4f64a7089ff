"""Jobs that apply field maps to extracts, independently of any target."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.ledger import ACCOUNT_MAP
from loadwright.jobs.workspace import read_table
from loadwright.operators.field_map import Field, FieldMap
from loadwright.operators.merge import drop_all_null_rows

DESCRIBED_POSTING_MAP = FieldMap(
    [
        Field("txn_id", "posting_id", "INTEGER"),
        Field("ACCT_ID", "account_id", "INTEGER"),
        Field("amt", "amount", "NUMERIC"),
        Field("amt", "original_amount", "NUMERIC"),
        Field("ccy", "ccy"),
        Field("memo", "description"),
        Field("version_no", "row_no", "INTEGER", auto_increment=True),
    ]
)

# Source and target names differ only in case, so this map renames nothing.
IDENTITY_MAP = FieldMap(
    [
        Field("EXTRACT_SEQ", "extract_seq", "INTEGER", auto_increment=True),
        Field("Acct_Id", "acct_id", "TEXT"),
        Field("holder_nm", "HOLDER_NM"),
    ]
)

DERIVED_POSTING_MAP = FieldMap(
    [
        Field("concat(txn_id, '-', version_no)", "posting_ref"),
        Field("coalesce(upper(nullif(trim(branch_cd), '')), 'UNKNOWN')", "branch_code"),
        Field("CASE WHEN amt < 0 THEN 'credit' WHEN amt >= 0 THEN 'debit' END", "side"),
        Field("abs(amt)", "magnitude", "NUMERIC"),
        Field("trunc(book_dt, 'month')", "booked_month", "DATE"),
        Field("datediff(date(changed_ts), book_dt)", "days_late", "INTEGER"),
        Field("'ledger'", "origin"),
    ]
)


def described_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename journal columns, mapping amt to two target columns."""
    return DESCRIBED_POSTING_MAP.apply(read_table(spark, data_dir, "src_postings"))


def unmapped_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an identity map to the account changes, passing all columns through unchanged."""
    return IDENTITY_MAP.apply(read_table(spark, data_dir, "src_accounts"))


def derived_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive journal columns with SQL expressions: debit/credit side, absolute amount, month and days late."""
    return DERIVED_POSTING_MAP.apply(read_table(spark, data_dir, "src_postings"))


def meaningful_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the account changes and drop all-null rows, as an upsert would."""
    return drop_all_null_rows(
        ACCOUNT_MAP.apply(read_table(spark, data_dir, "src_accounts"))
    )
