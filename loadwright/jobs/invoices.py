"""Load jobs for invoice lines, which are entered manually and stored as strings."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.workspace import open_workspace
from loadwright.operators.field_map import Field, FieldMap
from loadwright.operators.typed_rows import TypedRows, cast_to_declared_types
from loadwright.sources.files import CSV_ROWS_PER_FILE, read_csv, write_csv

TYPED_INVOICE_MAP = FieldMap(
    [
        Field("invoice_no", "invoice_no", "TEXT"),
        Field("qty", "quantity", "INTEGER"),
        Field("net_amt", "net_amount", "NUMERIC"),
        Field("issued", "issued_on", "DATE"),
    ]
)

CSV_SCHEMA = """
    line_seq bigint, invoice_no string, qty string, net_amt string, issued string, branch_cd string, remark string
"""
CSV_INVOICE_MAP = FieldMap(
    [
        Field("line_seq", "line_seq", "INTEGER"),
        Field("invoice_no", "invoice_no"),
        Field("net_amt", "net_text"),
        Field("branch_cd", "branch_code"),
        Field("remark", "description"),
    ]
)


def _parse_invoice_lines(lines_df: DataFrame) -> TypedRows:
    return cast_to_declared_types(
        lines_df, TYPED_INVOICE_MAP, date_format="DD/MM/YYYY", carry=["line_seq"]
    )


def load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast invoice lines to their declared types, then save and return the valid rows.

    Invalid rows are saved in full to a reject table, so data entry errors don't fail the load or lose data.
    """
    lake = open_workspace(spark, data_dir, "src_invoices").lake
    parsed = _parse_invoice_lines(lake.read("src_invoices"))
    lake.save("rejected_invoice_lines", parsed.rejected)
    return lake.save("invoice_lines", parsed.typed)


def report_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a report of the values that fail type validation, for manual correction."""
    lake = open_workspace(spark, data_dir, "src_invoices").lake
    return lake.save(
        "invoice_faults", _parse_invoice_lines(lake.read("src_invoices")).faults
    )


def transfer_by_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export invoice lines to CSV, load the files into a table and return it.

    Use this to exchange tables with systems that only support CSV. Quotes, padding and line breaks
    are preserved.
    """
    loader = open_workspace(spark, data_dir, "src_invoices")
    lines_df = loader.lake.read("src_invoices")
    export_dir = f"{loader.folder.path}/invoice_export"
    # Multiline CSV files aren't splittable, so the file count determines read parallelism.
    rows_per_task = lines_df.count() // max(2, spark.sparkContext.defaultParallelism)
    write_csv(
        lines_df, export_dir, rows_per_file=min(rows_per_task + 1, CSV_ROWS_PER_FILE)
    )
    return loader.lake.save(
        "invoice_texts", CSV_INVOICE_MAP.apply(read_csv(spark, export_dir, CSV_SCHEMA))
    )
