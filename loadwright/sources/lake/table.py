"""Write modes for a Parquet table.

An append writes the new rows once and reads nothing. A delete, update or upsert first finds the
partitions that contain affected rows, scanning only the required columns, and rewrites just those
partitions. A large table should therefore be partitioned by the column its loads use to replace data.
An unpartitioned table is never joined just to check whether it is affected.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from loadwright.errors import TableError
from loadwright.folders import Folder, ManagedFolder
from loadwright.functions.columns import all_of, column, columns, literal, quoted
from loadwright.operators import merge
from loadwright.operators.field_map import KeyCondition
from loadwright.operators.keys import semi_join, filter_by_key_ranges, anti_join
from loadwright.operators.merge import ARRIVAL_ORDER_COLUMN, Transform
from loadwright.operators.numbering import with_row_numbers
from loadwright.scratch import write_with_metrics
from loadwright.sources.lake.catalog import TableLayout, Partition, StagedCommit
from loadwright.sources.store import (
    Extract,
    validate_partition_values,
    rebalance_by_partition,
    resolve_column_names,
)

# Writing up to this many files per task is cheaper than another shuffle of the existing rows.
_FILES_PER_TASK = 8
_SMALL_FILE_BYTES = 16 << 20


class LakeTable:
    """A lake table opened for a single write; see ``Table``. New folders are created under ``staging``."""

    def __init__(
        self, name: str, staging: Folder, publish: Callable[[StagedCommit], None]
    ):
        self._spark = staging.spark
        self._name = name
        self._staging = staging
        self._publish = publish
        self._layout = TableLayout(self._spark, name)
        self._rows: DataFrame | None = None
        if self._spark.catalog.tableExists(name):
            self._layout = TableLayout.of(self._spark, name)
            if not self._layout.takes_files:
                raise TableError(
                    f"{name} can be read but not loaded: it is not a Parquet table without buckets"
                )
            # Spark caches file listings, and a rewrite must not miss files added by other writers.
            self._spark.catalog.refreshTable(name)
            self._rows = self._spark.table(name)

    @property
    def schema(self) -> StructType | None:
        return None if self._rows is None else self._rows.schema

    @property
    def rows(self) -> DataFrame:
        """The table's existing rows."""
        if self._rows is None:
            raise TableError(f"there is no table {self._name}")
        return self._rows

    def ensure(
        self,
        schema: StructType,
        partitioned_by: Sequence[str] = (),
        auto_increment: str | None = None,
    ) -> None:
        """Create an empty table if none exists. ``auto_increment`` values are generated when a load omits that column."""
        if self._rows is None:
            location = self._new_folder().create().path
            self._layout = TableLayout(
                self._spark, self._name, location, partitioned_by, auto_increment
            )
            self._layout.create(schema)
            self._rows = self._spark.table(self._name)

    def read_keys(
        self, keys: Sequence[str], near: DataFrame | None = None
    ) -> DataFrame:
        return (self.rows if near is None else self._rows_near(near, keys)).select(
            *columns(keys)
        )

    def partitions_with(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows in the partitions that ``rows`` belong to."""
        return (
            self._rows_in(self._rows_per_partition(rows))
            if self._layout.partitioned_by
            else self.rows
        )

    def greatest(self, name: str) -> str | None:
        return self.rows.agg(F.max(column(name)).cast("string")).first()[0]

    def row_count(self) -> int:
        return 0 if self._rows is None else self._rows.count()

    @contextmanager
    def fetch(self, rows: DataFrame) -> Iterator[Extract]:
        """Stage ``rows``. Except for upsert changes, the files use the table's layout so they can be committed as is."""
        partitioned_by = (
            () if ARRIVAL_ORDER_COLUMN in rows.columns else self._layout.partitioned_by
        )
        with self._new_folder() as folder:
            yield Extract.fetch(rows, self.schema, folder, partitioned_by)

    def append(self, extract: Extract) -> None:
        self._admit(extract)
        self._change([self._files_of(extract)], replaced=[])

    def overwrite(self, extract: Extract) -> None:
        self._admit(extract)
        self._change_all(self._files_of(extract))

    def overwrite_partitions(self, extract: Extract) -> None:
        """Overwrite only the partitions present in the extract (dynamic partition overwrite)."""
        self._admit(extract)
        staged_paths = [self._files_of(extract)]
        self._change(staged_paths, replaced=self._partitions_under(staged_paths))

    def replace(self, extract: Extract, conditions: Sequence[KeyCondition]) -> int:
        self._admit(extract)
        return self._delete_by_key(conditions, extract)

    def replace_slices(self, extract: Extract, keys: Sequence[str]) -> int:
        self._admit(extract)
        if not self._layout.partitioned_by:
            return self._exchange_all(anti_join(self.rows, extract.rows, keys), extract)
        key_groups = self._rows_near(extract.rows, keys).groupBy(
            expr(f"{self._label} AS _partition"), *columns(keys)
        )
        matched_counts_df = semi_join(
            key_groups.agg(F.count("*").alias("_rows")), extract.rows, keys
        )
        affected_partitions = {
            tuple(partition): count
            for partition, count in matched_counts_df.groupBy("_partition")
            .sum("_rows")
            .collect()
        }
        retained_df = anti_join(self._rows_in(affected_partitions), extract.rows, keys)
        return self._exchange(
            affected_partitions,
            self._regathered(retained_df, len(affected_partitions)),
            extract,
        )

    def upsert(
        self, extract: Extract, keys: Sequence[str], version_column: str | None = None
    ) -> None:
        self._admit(extract)
        changes_df = merge.compute_net_changes(
            self._numbered(extract), keys, extract.listed
        )
        if not self._layout.partitioned_by:
            self._change_all(
                self._write(
                    merge.upsert(
                        self.rows, changes_df, keys, extract.listed, version_column
                    )
                )
            )
            return
        candidates_df = self._rows_near(extract.rows, keys)
        affected_partitions = self._rows_per_partition(
            merge.find_superseded_rows(
                candidates_df, extract.rows, keys, version_column
            )
        )
        existing_df = self._rows_in(affected_partitions)
        updated_df = self._regathered(
            merge.apply_updates(
                existing_df, changes_df, keys, extract.listed, version_column
            ),
            len(affected_partitions),
        )
        inserts_df = rebalance_by_partition(
            merge.find_inserts(candidates_df, changes_df, keys).to(existing_df.schema),
            self._layout.partitioned_by,
        )
        self._change(
            [self._write(updated_df.union(inserts_df))], replaced=affected_partitions
        )

    def delete_by_key(self, conditions: Sequence[KeyCondition]) -> int:
        """Delete the rows matching all ``conditions`` and return their count. Requires at least one condition."""
        return self._delete_by_key(conditions, added=None)

    def truncate(self) -> None:
        """Delete all rows."""
        self._change_all(self._write(self.rows.limit(0)))

    def rewrite(
        self, find_affected_rows: Transform, transform: Transform, requires_join: bool
    ) -> None:
        """Apply ``transform`` to the partitions containing rows returned by ``find_affected_rows``.

        If finding those rows joins other tables (``requires_join``), an unpartitioned table is always rewritten.
        """
        should_scan = self._layout.partitioned_by or not requires_join
        affected_partitions = (
            self._rows_per_partition(find_affected_rows(self.rows))
            if should_scan
            else {(): 0}
        )
        # Build the plan even if no partition is affected, so an invalid expression fails regardless of the data.
        self._exchange(
            affected_partitions,
            transform(self._rows_in(affected_partitions)),
            added=None,
        )

    def compact(self, near: DataFrame | None = None, small_files: int = 16) -> None:
        """Compact partitions with more than ``small_files`` small files, optionally only those present in ``near``."""
        has_partition_columns = near is not None and set(
            self._layout.partitioned_by
        ) <= set(near.columns)
        candidates_df = (
            self.partitions_with(near) if has_partition_columns else self.rows
        )
        small_file_rows_df = candidates_df.where(
            f"_metadata.file_size < {_SMALL_FILE_BYTES}"
        )
        files_df = small_file_rows_df.selectExpr(
            *map(quoted, self._layout.partitioned_by), "_metadata.file_path AS _file"
        )
        file_counts = self._rows_per_partition(files_df.distinct())
        if partitions_to_compact := [
            partition for partition, count in file_counts.items() if count > small_files
        ]:
            self._change(
                [
                    self._write(
                        self._rows_in(partitions_to_compact).hint(
                            "rebalance", *self._layout.partitioned_by
                        )
                    )
                ],
                partitions_to_compact,
            )

    def detach(self) -> None:
        """Copy any rows still stored in attached files so that Spark can write to the table directly."""
        if self._layout.awaits_copy:
            self._change_all(self._write(self.rows))
        elif attached_partitions := self._layout.borrowed(self._layout.partitions()):
            self._change(
                [self._write(self._rows_in(attached_partitions))], attached_partitions
            )

    def _exchange(
        self,
        affected_partitions: dict[Partition, int],
        retained_df: DataFrame,
        added: Extract | None,
    ) -> int:
        staged_paths = [self._write(retained_df)] if affected_partitions else []
        if added:
            staged_paths.append(self._files_of(added))
        if staged_paths:
            self._change(staged_paths, replaced=affected_partitions)
        return sum(affected_partitions.values())

    def _exchange_all(self, retained_df: DataFrame, added: Extract) -> int:
        """Rewrite an unpartitioned table and return the deleted row count, derived from the write metrics."""
        with self._new_folder() as folder:
            deleted_count = (
                self.rows.count()
                - write_with_metrics(retained_df, folder.path).row_count
            )
            self._change([folder.hand_over(), self._files_of(added)], replaced=[()])
        return deleted_count

    def _delete_by_key(
        self, conditions: Sequence[KeyCondition], added: Extract | None
    ) -> int:
        """Delete matching rows, skipping the rewrite if there are none. Predicate pushdown makes that check cheap."""
        predicate = all_of(column(name) == lit(value) for name, value in conditions)
        affected_partitions = self._rows_per_partition(self.rows.where(predicate))
        return self._exchange(
            affected_partitions,
            merge.delete_where(self._rows_in(affected_partitions), predicate),
            added,
        )

    def _admit(self, extract: Extract) -> None:
        self.ensure(StructType([extract.rows.schema[name] for name in extract.listed]))
        extract.require_columns_in(self.rows.schema, self._name)

    def _change(self, staged_paths: list[str], replaced: Collection[Partition]) -> None:
        """Commit the staged files, copying any attached rows whose folder would otherwise be modified or orphaned."""
        layout, replaced = self._layout, list(replaced)
        if layout.awaits_copy and layout.partitioned_by:
            staged_paths = [
                *staged_paths,
                self._write(self.rows.where(f"NOT {self._is_in(replaced)}")),
            ]
        elif layout.attached and (
            attached_partitions := layout.borrowed(
                self._partitions_under(staged_paths) - set(replaced)
            )
        ):
            staged_paths = [
                self._write(self._rows_in(attached_partitions)),
                *staged_paths,
            ]
            replaced = [*replaced, *attached_partitions]
        self._publish(StagedCommit(self._name, staged_paths, replaced))

    def _change_all(self, staged_path: str) -> None:
        self._publish(
            StagedCommit(self._name, [staged_path], self._layout.partitions())
        )

    def _partitions_under(self, staged_paths: Sequence[str]) -> set[Partition]:
        return {
            partition
            for path in staged_paths
            for partition in self._layout.partition_folders(Folder(self._spark, path))
        }

    def _files_of(self, extract: Extract) -> str:
        """Return the path to commit: the extract's own folder, or a new one if auto-increment values are needed."""
        df = self._numbered(extract)
        return extract.folder.hand_over() if df is extract.rows else self._write(df)

    def _numbered(self, extract: Extract) -> DataFrame:
        if self._layout.auto_increment is None:
            return extract.rows
        (identity_column,) = resolve_column_names(
            self.rows.schema, [self._layout.auto_increment]
        )
        if identity_column in extract.listed:
            return extract.rows
        return with_row_numbers(
            extract.rows,
            self.rows.schema[identity_column],
            first=int(self.greatest(identity_column) or 0) + 1,
        )

    @property
    def _label(self) -> str:
        """SQL expression for a row's partition values. Filtering on it enables partition pruning."""
        return _string_array_expr(map(quoted, self._layout.partitioned_by))

    def _is_in(self, partitions: Collection[Partition]) -> str:
        in_list = ", ".join(
            _string_array_expr(map(literal, partition)) for partition in partitions
        )
        return f"{self._label} IN ({in_list})" if in_list else "false"

    def _rows_per_partition(self, rows: DataFrame) -> dict[Partition, int]:
        """Count rows per non-empty partition. The collected result is no larger than the catalog's partition list."""
        return {
            tuple(partition): count
            for partition, count in rows.groupBy(expr(self._label)).count().collect()
        }

    def _rows_in(self, partitions: Collection[Partition]) -> DataFrame:
        return self.rows.where(self._is_in(partitions))

    def _rows_near(self, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows that may share a key with ``source_df``, pruning partitions if the key determines them."""
        can_prune_partitions = set(self._layout.partitioned_by) <= set(
            resolve_column_names(self.rows.schema, keys)
        )
        return filter_by_key_ranges(
            self.partitions_with(source_df) if can_prune_partitions else self.rows,
            source_df,
            keys,
        )

    def _regathered(self, joined_df: DataFrame, partition_count: int) -> DataFrame:
        """Rebalance to limit the file count when writing many partitions, as a join may spread each over all tasks."""
        return (
            rebalance_by_partition(joined_df, self._layout.partitioned_by)
            if partition_count > _FILES_PER_TASK
            else joined_df
        )

    def _write(self, rows: DataFrame) -> str:
        partition_columns = list(self._layout.partitioned_by)
        rows = (
            rebalance_by_partition(rows, partition_columns)
            if self._layout.awaits_copy
            else rows
        )
        with self._new_folder() as folder:
            validate_partition_values(rows, partition_columns).write.parquet(
                folder.path, partitionBy=partition_columns or None
            )
            return folder.hand_over()

    def _new_folder(self) -> ManagedFolder:
        return ManagedFolder(
            self._staging, "rows-" + re.findall(r"\w+", self._name)[-1]
        )


def _string_array_expr(expressions: Iterator[str]) -> str:
    return f"array({', '.join(f'string({expression})' for expression in expressions)})"
