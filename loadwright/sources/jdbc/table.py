"""Write modes for JDBC tables.

Executors write to a staging table in parallel, and a single transaction then moves the rows into
the target table. A failed write therefore commits nothing, and task retries create no duplicates.
Only insert-only database accounts bypass staging and lose these guarantees.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import encode, octet_length
from pyspark.sql.types import StringType, StructType

from loadwright.errors import TableError
from loadwright.functions.columns import any_of, columns, quoted
from loadwright.operators import merge
from loadwright.operators.field_map import KeyCondition
from loadwright.operators.keys import get_key_ranges
from loadwright.scratch import Scratch
from loadwright.sources.jdbc.connection import JdbcConnection
from loadwright.sources.jdbc.dialects import Transfer, make_staging_name
from loadwright.sources.jdbc.scan import scan, sql_literal
from loadwright.sources.store import Extract, Split, resolve_column_names

_MAX_STAGING_ATTEMPTS = 3


class DatabaseTable:
    """A database table opened for a single load; see ``Table``."""

    def __init__(self, name: str, connection: JdbcConnection):
        self._name = name
        self._connection = connection
        self._profile = connection.profile
        self._dialect = connection.dialect
        self.schema = (
            scan(connection, f"SELECT * FROM {name}").schema
            if connection.has_table(name)
            else None
        )

    def read_keys(
        self, keys: Sequence[str], near: DataFrame | None = None
    ) -> DataFrame:
        key_ranges = {} if near is None else get_key_ranges(near, keys)
        predicates = [
            (
                "1 = 0"
                if low is None
                else f"{name} BETWEEN {sql_literal(low)} AND {sql_literal(high)}"
            )
            for name, (low, high) in zip(
                self._identifiers(self.schema, list(key_ranges)),
                key_ranges.values(),
                strict=True,
            )
        ]
        select_list = ", ".join(self._identifiers(self.schema, keys))
        query = f"SELECT {select_list} FROM {self._name} WHERE {' AND '.join(predicates) or '1 = 1'}"
        return scan(
            self._connection, query, Split(keys, self._profile.connections)
        ).toDF(*keys)

    def greatest(self, name: str) -> str | None:
        (identifier,) = self._identifiers(self.schema, [name])
        max_df = scan(
            self._connection, f"SELECT MAX({identifier}) AS mark FROM {self._name}"
        )
        return max_df.selectExpr("CAST(mark AS string)").first()[0]

    def row_count(self) -> int:
        return 0 if self.schema is None else self._connection.count(self._name)

    @contextmanager
    def fetch(self, rows: DataFrame) -> Iterator[Extract]:
        with Scratch(self._connection.spark, "extract") as folder:
            yield Extract.fetch(rows, self.schema, folder)

    def append(self, extract: Extract) -> None:
        if self._profile.insert_only:
            self._append_directly(extract)
            return
        with self._staged(extract) as transfer:
            self._connection.change(self._dialect.insert(transfer))

    def overwrite(self, extract: Extract) -> None:
        with self._staged(extract) as transfer:
            self._connection.change(f"DELETE FROM {self._name}")
            self._connection.change(self._dialect.insert(transfer))

    def replace(self, extract: Extract, conditions: Sequence[KeyCondition]) -> int:
        keys, values = zip(*conditions, strict=True)
        with self._staged(extract) as transfer:
            predicate = " AND ".join(
                f"{name} = ?" for name in self._identifiers(self.schema, keys)
            )
            deleted_count = self._connection.change(
                f"DELETE FROM {self._name} WHERE {predicate}", *values
            )
            self._connection.change(self._dialect.insert(transfer))
        return deleted_count

    def replace_slices(self, extract: Extract, keys: Sequence[str]) -> int:
        quoted_keys = self._identifiers(extract.rows.schema, keys)
        self._require_comparable(extract.rows, keys)
        with self._staged(extract) as transfer:
            deleted_count = self._connection.change(
                self._dialect.delete_slices(transfer, quoted_keys)
            )
            self._connection.change(self._dialect.insert(transfer))
        return deleted_count

    def upsert(
        self, extract: Extract, keys: Sequence[str], version_column: str | None = None
    ) -> None:
        quoted_keys = self._identifiers(extract.rows.schema, keys)
        self._require_comparable(
            extract.rows, [*keys, version_column] if version_column else keys
        )
        changes = merge.compute_net_changes(extract.rows, keys, extract.listed)
        if self.schema is None:
            self._create(changes.keyed)
            self._connection.run(
                f"ALTER TABLE {self._name} ADD UNIQUE ({', '.join(quoted_keys)})"
            )
        with self.fetch(
            changes.keyed.unionByName(changes.keyless)
        ) as net_extract, self._staged(net_extract) as transfer:
            if version_column:
                (quoted_version,) = self._identifiers(
                    extract.rows.schema, [version_column]
                )
                self._connection.change(
                    self._dialect.discard_outdated(
                        transfer, quoted_keys, quoted_version
                    )
                )
            for statement in self._dialect.upsert(transfer, quoted_keys):
                self._connection.change(statement)

    def compact(self, near: DataFrame | None = None) -> None:
        """Do nothing, since the database manages its own storage."""

    def _append_directly(self, extract: Extract) -> None:
        """Append without a staging table.

        Each task commits independently, so a failed load may leave a partial write and a retry may duplicate rows.
        """
        if self.schema is None:
            raise TableError(
                f"there is no table {self._name}, and profile {self._profile.name} may only insert"
            )
        extract.require_columns_in(self.schema, self._name)
        self._write(self._name, extract.rows)

    def _require_comparable(self, rows: DataFrame, column_names: Sequence[str]) -> None:
        """Reject strings that the database would truncate when comparing, as they could match the wrong key."""
        max_length = self._dialect.longest_comparable
        text_columns = _text_columns(rows.select(*columns(column_names)).schema)
        if max_length and text_columns:
            too_long = any_of(
                octet_length(encode(col, "UTF-16BE")) > 2 * max_length
                for col in columns(text_columns)
            )
            if not rows.where(too_long).isEmpty():
                raise TableError(
                    f"{self._name} can't be matched by a key of more than {max_length} characters"
                )

    def _identifiers(
        self, schema: StructType, column_names: Sequence[str]
    ) -> list[str]:
        return [
            self._connection.quote(name)
            for name in resolve_column_names(schema, column_names)
        ]

    def _write(self, table: str, rows: DataFrame, **options: str) -> None:
        rows.write.jdbc(
            self._profile.url,
            table,
            "append",
            {**self._profile.spark_options, **options},
        )

    def _create(self, rows: DataFrame) -> None:
        text_columns = _text_columns(rows.schema)
        options = {}
        if text_columns and self._dialect.text_type:
            options["createTableColumnTypes"] = ", ".join(
                f"{quoted(n)} {self._dialect.text_type}" for n in text_columns
            )
        self._write(self._name, rows.limit(0), **options)
        self.schema = rows.schema

    @contextmanager
    def _staged(self, extract: Extract) -> Iterator[Transfer]:
        """Load the extract into a staging table that is dropped when the enclosing transaction ends."""
        if self.schema is None:
            self._create(extract.rows)
        extract.require_columns_in(self.schema, self._name)
        staging_table = make_staging_name(self._name)
        schema = extract.rows.schema
        quoted_columns = self._identifiers(schema, schema.names)
        with self._connection.transaction() as cleanup:
            if statement := self._dialect.create_staging(
                staging_table, self._name, quoted_columns
            ):
                self._connection.run(statement)
            cleanup.callback(self._drop_staging, staging_table)
            self._fill(staging_table, extract)
            yield Transfer(
                self._name,
                staging_table,
                quoted_columns,
                self._identifiers(schema, _text_columns(schema)),
            )

    def _fill(self, staging_table: str, extract: Extract) -> None:
        """Write the extract to the staging table, retrying on a row count mismatch.

        Spark reruns a task that is lost just after its commit; the count check detects the resulting duplicates.
        """
        for _ in range(_MAX_STAGING_ATTEMPTS):
            self._write(staging_table, extract.rows)
            if (staged_count := self._connection.count(staging_table)) == extract.count:
                return
            self._connection.run(f"DELETE FROM {staging_table}")
        raise TableError(
            f"{staged_count} rows reached the staging table instead of {extract.count}"
        )

    def _drop_staging(self, staging_table: str) -> None:
        if self._connection.has_table(staging_table):
            self._connection.run(f"DROP TABLE {staging_table}")


def _text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
