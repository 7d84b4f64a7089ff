"""Assign auto-increment values to rows read from Parquet files."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField


def with_row_numbers(scan: DataFrame, id_field: StructField, first: int) -> DataFrame:
    """Number the rows of a file scan consecutively from ``first``, without sorting them.

    Each number is derived from the row's index in its file, so it is deterministic across task retries.
    The driver collects only one entry per file, comparable to the file listing Spark holds for any scan.
    """
    df = scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
    )
    row_counts = dict(sorted(df.groupBy("_file").count().collect()))
    offsets = list(accumulate(row_counts.values(), initial=first))[:-1]
    file_offsets = pa.table(
        {
            "_file": pa.array(row_counts, pa.string()),
            "_start": pa.array(offsets, pa.int64()),
        }
    )
    return (
        df.join(scan.sparkSession.createDataFrame(file_offsets), "_file")
        .withColumn(id_field.name, expr("_start + _place").cast(id_field.dataType))
        .drop("_file", "_place", "_start")
    )
