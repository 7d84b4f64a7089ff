"""Jobs for payment notices, which arrive as JSON strings that may be malformed or inconsistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright.functions.json_text import strict_from_json
from loadwright.jobs.workspace import read_table
from loadwright.loader import Loader
from loadwright.operators.json_documents import infer_member_types
from loadwright.scratch import Scratch
from loadwright.sources.files import split_json_lines, parse_json_lines

NOTICE_SCHEMA = """
    ref string, account bigint, amount double, urgent boolean,
    payer struct<name: string, zone: string>, invoices array<string>, note string
"""
PAID_INVOICES_SCHEMA = "ref string, amount double, invoices array<string>"


def typed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each notice into a flat, typed row. Malformed JSON yields a row with ``readable`` set to false."""
    notice_col = strict_from_json(col("body"), StructType.fromDDL(NOTICE_SCHEMA))
    return (
        read_table(spark, data_dir, "src_payments")
        .select("doc_seq", notice_col.alias("notice"))
        .selectExpr(
            "doc_seq",
            "notice IS NOT NULL AS readable",
            "notice.ref AS payment_ref",
            "notice.account AS account_id",
            "notice.amount",
            "notice.urgent",
            "notice.payer.name AS payer_name",
            "notice.payer.zone AS payer_zone",
            "array_size(notice.invoices) AS invoice_count",
            r"trim(regexp_replace(notice.note, r'\s+', ' ')) AS note",
        )
    )


def notice_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and frequency of each JSON field in the notices, to detect schema drift."""
    return infer_member_types(read_table(spark, data_dir, "src_payments"), "body")


def load_paid_invoices(
    loader: Loader, input_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load a directory of JSON Lines notices into a table with one row per paid invoice.

    A notice without invoices still yields one row. Malformed lines are appended unchanged to ``quarantine_dir``.
    """
    with Scratch(loader.spark) as scratch:
        parsed_df = parse_json_lines(
            loader.spark, input_dir, StructType.fromDDL(PAID_INVOICES_SCHEMA)
        )
        lines = split_json_lines(scratch.keep(parsed_df).rows)
        lines.broken.write.mode("append").text(quarantine_dir)
        paid_df = lines.documents.selectExpr(
            "*", "posexplode_outer(invoices) AS (place, invoice_no)"
        ).selectExpr(
            "ref AS payment_ref", "amount", "place + 1 AS invoice_pos", "invoice_no"
        )
        return loader.lake.save("paid_invoices", paid_df)
