"""File I/O for exchanging CSV, JSON Lines and partitioned Parquet data with other systems."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright.functions.json_text import strict_from_json
from loadwright.sources.store import validate_partition_values, rebalance_by_partition

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files aren't splittable, so limit their size: each is read by a single task.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = CSV_ROWS_PER_FILE,
    line_sep: str = "\n",
) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Nulls and empty strings both become empty fields."""
    df.write.options(
        **_CSV_OPTIONS, lineSep=line_sep, quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files with headers, failing on any header or row that doesn't match ``schema``."""
    return spark.read.options(**_CSV_OPTIONS, lineSep=line_sep).csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


class JsonLines(NamedTuple):
    """Valid records as typed columns (``documents``) and malformed lines as raw text (``broken``)."""

    documents: DataFrame
    broken: DataFrame


def parse_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each line into a ``document`` struct matching ``schema``, keeping malformed lines in ``broken``."""
    return (
        spark.read.text(path)
        .select("value", strict_from_json(col("value"), schema).alias("document"))
        .selectExpr(
            "document",
            r"if(document IS NULL AND value RLIKE r'\S', value, NULL) AS broken",
        )
    )


def split_json_lines(parsed_df: DataFrame) -> JsonLines:
    """Split the output of ``parse_json_lines`` into valid and malformed records, dropping blank lines.

    Materialize the input first to avoid parsing it twice.
    """
    return JsonLines(
        documents=parsed_df.where("document IS NOT NULL").select("document.*"),
        broken=parsed_df.where("broken IS NOT NULL").select("broken"),
    )


def write_slices(df: DataFrame, path: str, partition_column: str) -> None:
    """Write Parquet partitioned by ``partition_column``, using dynamic partition overwrite.

    Only the partitions present in ``df`` are replaced. Rebalancing keeps the file count per
    partition low while still spreading very large partitions across multiple tasks.
    """
    (
        rebalance_by_partition(
            validate_partition_values(df, [partition_column]), [partition_column]
        )
        .write.partitionBy(partition_column)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
