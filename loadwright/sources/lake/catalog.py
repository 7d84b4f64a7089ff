"""Read table metadata from the Spark catalog and commit staged Parquet folders to tables.

Spark can't overwrite a folder that it is reading, and a job that fails partway through an overwrite
loses the data. Writes therefore always go to a new folder first, and ``ALTER TABLE`` then sets the
table or partition location to that folder.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import chain
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadwright.folders import Folder
from loadwright.functions.columns import literal, quoted
from loadwright.sources.store import NULL_PARTITION, resolve_column_names

_AUTO_INCREMENT_PROPERTY = "loadwright.auto-increment"
# The value is hex-encoded because Spark redacts properties that contain words such as "url" or "token".
_ATTACHMENT_PROPERTY = "loadwright.attachment"
_MAX_CONCURRENT_COMMANDS = 16

# Partition column values as strings. An unpartitioned table has a single partition, the empty tuple.
type Partition = tuple[str | None, ...]


class StagedCommit(NamedTuple):
    """A pending write that adds the ``staged`` folders to ``table`` and overwrites its ``replaced`` partitions."""

    table: str
    staged: Sequence[str]
    replaced: Sequence[Partition]


def attach_files(
    name: str,
    source: Folder,
    managed_folder: Folder,
    partitioned_by: Sequence[str],
    auto_increment: str | None,
) -> None:
    """Register an external table over the ``source`` Parquet file or folder.

    A partitioned source keeps its partitioning. Otherwise, ``partitioned_by`` applies when the data is first copied.
    """
    spark = source.spark
    schema = spark.read.parquet(source.path).schema
    layout = TableLayout(
        spark,
        name,
        managed_folder.path,
        _infer_partition_columns(source),
        auto_increment,
        source.path,
    )
    if layout.partitioned_by:
        folders = layout.partition_folders(source)
        managed_folder.create()
        layout.create(
            schema,
            dict(
                zip(
                    layout.as_spark_writes(folders, schema),
                    folders.values(),
                    strict=True,
                )
            ),
        )
        return
    partition_columns = resolve_column_names(schema, partitioned_by)
    fields = [field for field in schema if field.name not in partition_columns] + [
        schema[name] for name in partition_columns
    ]
    replace(layout, location=source.path, partitioned_by=partition_columns).create(
        StructType(fields)
    )


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table.

    ``attached`` is the path of externally owned files; the table may still reference some or all of
    them. ``takes_files`` indicates whether plain Parquet files can be committed to the table.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    partitioned_by: Sequence[str] = ()
    auto_increment: str | None = None
    attached: str | None = None
    takes_files: bool = True

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> Self:
        """Load the layout of a table or view from the catalog."""
        metadata = _describe(spark, name)
        properties = metadata.get("table_properties", {})
        attachment = (
            json.loads(bytes.fromhex(properties[_ATTACHMENT_PROPERTY]))
            if _ATTACHMENT_PROPERTY in properties
            else {}
        )
        return cls(
            spark,
            name,
            location=metadata.get("location")
            and Folder(spark, metadata["location"]).path,
            partitioned_by=metadata.get("partition_columns")
            or attachment.get("partitioned_by", ()),
            auto_increment=properties.get(_AUTO_INCREMENT_PROPERTY),
            attached=attachment.get("path"),
            takes_files=metadata.get("provider", "").lower() == "parquet"
            and "bucket_columns" not in metadata,
        )

    @property
    def awaits_copy(self) -> bool:
        """Whether the table still points directly at its unpartitioned attached files."""
        return self.attached is not None and self.location == self.attached

    def create(
        self, schema: StructType, partitions: Mapping[Partition, Folder] | None = None
    ) -> None:
        """Register an external Parquet table with this layout in the catalog."""
        partition_columns = () if self.awaits_copy else self.partitioned_by
        attachment = (
            json.dumps(
                {"path": self.attached, "partitioned_by": list(self.partitioned_by)}
            )
            .encode()
            .hex()
        )
        properties = _tblproperties_clause(
            {
                _AUTO_INCREMENT_PROPERTY: self.auto_increment,
                _ATTACHMENT_PROPERTY: self.attached and attachment,
            }
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet"
            + (
                f" PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
                if partition_columns
                else ""
            )
            + f" LOCATION {literal(self.location)} {properties}"
        )
        self._add(partitions or {})

    def partitions(self) -> list[Partition]:
        """List all partitions registered in the catalog."""
        if not self.partitioned_by:
            return [()]
        if self.awaits_copy:
            return []
        return [
            _parse_partition_path(path)
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def borrowed(self, candidates: Iterable[Partition]) -> list[Partition]:
        """Return the candidate partitions that are still backed by the attached files."""
        folders = (
            self._folders_of(set(candidates) & set(self.partitions()))
            if self.attached
            else {}
        )
        return [
            partition
            for partition, folder in folders.items()
            if f"{folder.path}/".startswith(f"{self.attached}/")
        ]

    def partition_folders(self, root: Folder) -> dict[Partition, Folder]:
        """Discover the partitions under ``root`` and map each to its folder."""
        folders = {(): root}
        for _ in self.partitioned_by:
            folders = {
                values + _parse_partition_path(name): folder / name
                for values, folder in folders.items()
                for name in folder.names()
                if "=" in name
            }
        return folders

    def as_spark_writes(
        self, partitions: Iterable[Partition], schema: StructType
    ) -> list[Partition]:
        """Normalize externally written partition values, such as ``month=01``, to Spark's format for their type."""
        types = [schema[name].dataType.simpleString() for name in self.partitioned_by]
        cast_exprs = ", ".join(
            f"string(CAST(given[{index}] AS {dtype}))"
            for index, dtype in enumerate(types)
        )
        partitions_expr = f"from_json({literal(json.dumps(list(partitions)))}, 'array<array<string>>')"
        return list(
            map(
                tuple,
                self.spark.sql(
                    f"SELECT transform({partitions_expr}, given -> array({cast_exprs}))"
                ).first()[0],
            )
        )

    def publish(
        self, staged: Sequence[Folder], replaced: Sequence[Partition]
    ) -> list[Folder]:
        """Apply a ``StagedCommit`` and return the folders that the table no longer references.

        This is idempotent, so an interrupted commit can be completed by retrying it.
        """
        incoming_folders = defaultdict(list)
        for root in staged:
            for partition, folder in self.partition_folders(root).items():
                incoming_folders[partition].append(folder)
        for index, partition in enumerate(replaced):
            if partition not in incoming_folders:
                incoming_folders[partition].append(
                    (staged[0] / f"_emptied-{index}" / "rows").create()
                )
        existing_folders = self._folders_of(
            set(self.partitions()) & set(incoming_folders)
        )
        overwritten = set(replaced)

        def commit_partition(partition: Partition) -> Folder:
            current = existing_folders.get(partition)
            folders = incoming_folders[partition]
            is_append = (
                current is not None
                and partition not in overwritten
                and any(current.names())
            )
            target = current if is_append else folders[0]
            for folder in folders:
                if folder.path != target.path:
                    folder.move_files_to(target)
            if current is not None and (current.path != target.path or not partition):
                self.spark.sql(
                    f"ALTER TABLE {self.name} {self._clause(partition)} SET LOCATION {literal(target.path)}"
                )
            return target

        with ThreadPoolExecutor(_MAX_CONCURRENT_COMMANDS) as pool:
            targets = dict(
                zip(
                    incoming_folders,
                    pool.map(commit_partition, incoming_folders),
                    strict=True,
                )
            )
        if self.awaits_copy and self.partitioned_by:
            self._exchange_for_partitioned(staged[0], targets)
        else:
            self._add(
                {
                    partition: target
                    for partition, target in targets.items()
                    if partition not in existing_folders
                }
            )
            if self.partitioned_by:
                # The location is unchanged, but setting it makes Spark invalidate the table's stale statistics.
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {literal(self.location)}"
                )
        self.spark.catalog.refreshTable(self.name)
        active_paths = {target.path for target in targets.values()}
        return [
            folder
            for folder in chain(existing_folders.values(), *incoming_folders.values())
            if folder.path not in active_paths
        ]

    def _exchange_for_partitioned(
        self, root: Folder, partitions: Mapping[Partition, Folder]
    ) -> None:
        """Swap in a new partitioned table under the same name, since an existing table can't be partitioned."""
        temp_name = f"{self.name.rpartition('.')[0]}.draft_{uuid.uuid4().hex}"
        temp_layout = replace(self, name=temp_name, location=root.path, attached=None)
        temp_layout.create(self.spark.table(self.name).schema, partitions)
        self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {self.name}")

    def _folders_of(self, partitions: set[Partition]) -> dict[Partition, Folder]:
        def get_partition_folder(partition: Partition) -> Folder:
            target = f"{self.name} {self._clause(partition)}"
            return Folder(
                self.spark,
                (
                    _describe(self.spark, target)["location"]
                    if partition
                    else self.location
                ),
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_COMMANDS) as pool:
            return dict(
                zip(partitions, pool.map(get_partition_folder, partitions), strict=True)
            )

    def _add(self, partitions: Mapping[Partition, Folder]) -> None:
        clauses = [
            f"{self._clause(values)} LOCATION {literal(folder.path)}"
            for values, folder in partitions.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(clauses)}")

    def _clause(self, partition: Partition) -> str:
        pairs = zip(self.partitioned_by, partition, strict=True)
        partition_spec = ", ".join(
            f"{quoted(name)} = {literal(value)}" for name, value in pairs
        )
        return f"PARTITION ({partition_spec})" if partition_spec else ""


def _describe(spark: SparkSession, target: str) -> dict[str, Any]:
    ((metadata_json,),) = spark.sql(f"DESCRIBE EXTENDED {target} AS JSON").collect()
    return json.loads(metadata_json)


def _tblproperties_clause(properties: dict[str, str | None]) -> str:
    assignments = ", ".join(
        f"{literal(name)} = {literal(value)}"
        for name, value in properties.items()
        if value
    )
    return f"TBLPROPERTIES ({assignments})" if assignments else ""


def _infer_partition_columns(folder: Folder) -> list[str]:
    """Infer partition columns from Hive-style subfolder names, outermost first."""
    first_entry = next(folder.names(), "")
    if "=" not in first_entry or not folder.has(first_entry):
        return []
    return [
        unquote(first_entry.partition("=")[0]),
        *_infer_partition_columns(folder / first_entry),
    ]


def _parse_partition_path(path: str) -> Partition:
    """Parse partition values from a path such as ``ledger=1/booked_on=2025-01-31``."""
    values = (part.partition("=")[2] for part in path.split("/"))
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )
