"""An ``upsert`` output format for Spark applications that don't use job specs::

    df.write.format("upsert").options(table="accounts", keys="account_id").save(mode="append")

A ``Loader`` registers the format for the profile in its ``upsert.profile`` setting, so writes need no URL
or credentials. Columns listed in the ``auto_increment`` option are generated by the database, and all-null
rows are skipped. For duplicate keys, the DataFrame's last row is kept.

All tasks write to one staging table, each over one connection, and tag their rows with an attempt ID. Once
all tasks succeed, one statement merges the rows of the committed attempts. A failed write therefore
leaves the target unchanged, and a retried task creates no duplicates.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from loadwright.errors import SpecError, TableError
from loadwright.shipping import ship_library
from loadwright.sources.jdbc.dialects import Transfer, make_staging_name
from loadwright.sources.profiles import Profile
from loadwright.sources.python_clients import PythonClient

# Metadata columns added to the staging table alongside the data columns.
_STAGING_MARKER_COLUMNS = {
    "load_attempt": "CAST('' AS CHAR(32))",
    "load_task": "CAST(0 AS DECIMAL(18))",
    "load_row": "CAST(0 AS DECIMAL(18))",
}


def register_upsert_format(spark: SparkSession, profile: Profile) -> None:
    """Register the ``upsert`` format on the session, targeting the profile's database."""
    client = PythonClient.of(profile)

    class UpsertFormat(DataSource):
        @classmethod
        def name(cls) -> str:
            return "upsert"

        def writer(self, schema: StructType, overwrite: bool) -> UpsertWriter:
            if overwrite:
                raise SpecError(
                    "an upsert keeps the stored rows, so its save mode must be append"
                )
            if missing_options := [
                name for name in ("table", "keys") if name not in self.options
            ]:
                raise SpecError(
                    f"the upsert format needs the option {', '.join(missing_options)}"
                )
            return UpsertWriter(
                client,
                profile.full_name(self.options["table"]),
                self.options,
                schema.names,
            )

    ship_library(spark)
    spark.dataSource.register(UpsertFormat)


@dataclass
class StagedCommitMessage(WriterCommitMessage):
    """Identifies the rows staged by one task attempt."""

    attempt: str


class UpsertWriter(DataSourceArrowWriter):
    """Creates a staging table, loads it from the executors, and merges it into the target once all tasks succeed."""

    def __init__(
        self,
        client: PythonClient,
        table: str,
        options: Mapping[str, str],
        column_names: Sequence[str],
    ):
        self._client = client
        self._table = table
        self._staging = make_staging_name(table)
        identity_columns = _parse_name_list(options.get("auto_increment", ""))
        keys = _parse_name_list(options["keys"])
        self._written = [
            name for name in column_names if name.lower() not in identity_columns
        ]
        if not keys <= set(map(str.lower, self._written)):
            raise SpecError(f"the rows lack one of the key columns {options['keys']}")
        with client.transaction() as cursor:
            cursor.execute(f"SELECT * FROM {table} WHERE 1 = 0")
            target_columns = {
                name.lower(): client.quote(name) for name, *_ in cursor.description
            }
            if unknown_columns := [
                name for name in self._written if name.lower() not in target_columns
            ]:
                raise TableError(
                    f"table {table} has no column {', '.join(unknown_columns)}"
                )
            self._columns = [target_columns[name.lower()] for name in self._written]
            self._keys = [target_columns[name] for name in sorted(keys)]
            marker_exprs = [
                f"{value} AS {name}" for name, value in _STAGING_MARKER_COLUMNS.items()
            ]
            cursor.execute(
                client.dialect.create_staging(
                    self._staging, table, [*self._columns, *marker_exprs]
                )
            )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedCommitMessage:
        attempt_id = uuid.uuid4().hex
        partition_id = TaskContext.get().partitionId()
        row_numbers = count()
        insert_sql = f"INSERT INTO {self._staging} VALUES ({self._client.markers(len(self._columns) + len(_STAGING_MARKER_COLUMNS))})"
        with self._client.transaction() as cursor:
            for batch in iterator:
                rows = zip(
                    *(self._values(batch[name]) for name in self._written), strict=True
                )
                staging_rows = [
                    (*row, attempt_id, partition_id, next(row_numbers))
                    for row in rows
                    if row.count(None) < len(row)
                ]
                cursor.executemany(insert_sql, staging_rows)
        return StagedCommitMessage(attempt_id)

    def commit(self, messages: list[StagedCommitMessage | None]) -> None:
        transfer = Transfer(
            self._table, "staged", self._columns, query=self._last_of_each_key(messages)
        )
        with self._client.transaction() as cursor:
            for statement in self._client.dialect.upsert(transfer, self._keys):
                cursor.execute(statement)
        self._drop_staging()

    def abort(self, messages: list[StagedCommitMessage | None]) -> None:
        self._drop_staging()

    def _values(self, column: pa.Array) -> list:
        """Convert to a list. Decimals become strings, which all clients can send and all databases parse exactly."""
        return (
            column.cast(pa.string()) if pa.types.is_decimal(column.type) else column
        ).to_pylist()

    def _last_of_each_key(self, messages: list[StagedCommitMessage | None]) -> str:
        # Some databases limit IN lists to 1,000 values.
        attempt_id_chunks = batched(
            (f"'{message.attempt}'" for message in messages if message), 1000
        )
        attempt_filter = " OR ".join(
            [
                "1 = 0",
                *(
                    f"load_attempt IN ({', '.join(chunk)})"
                    for chunk in attempt_id_chunks
                ),
            ]
        )
        select_list = ", ".join(self._columns)
        row_number_expr = f"ROW_NUMBER() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY load_task DESC, load_row DESC)"
        dedup_filter = " OR ".join(
            ["load_place = 1", *(f"{key} IS NULL" for key in self._keys)]
        )
        ranked_sql = f"SELECT {select_list}, {row_number_expr} AS load_place FROM {self._staging} WHERE {attempt_filter}"
        return f"SELECT {select_list} FROM ({ranked_sql}) ranked WHERE {dedup_filter}"

    def _drop_staging(self) -> None:
        with self._client.transaction() as cursor:
            cursor.execute(f"DROP TABLE {self._staging}")


def _parse_name_list(option_value: str) -> set[str]:
    return {name.strip().lower() for name in option_value.split(",")}
