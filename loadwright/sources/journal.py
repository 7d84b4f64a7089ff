"""An append-only Parquet table for small batches of job log records."""

import io
import threading
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.folders import Folder, ManagedFile

FILES_PER_MERGE = 256


class Journal:
    """A log written directly with PyArrow, so appends need no Spark job and cluster failures can still be recorded.

    When small files accumulate, the older half is compacted, giving readers time to read the newer files.
    Reading the files during compaction, or after a crash partway through it, returns duplicate rows.
    """

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = StructType.fromDDL(schema)
        self._unmerged: list[tuple[ManagedFile, pa.Table]] = []
        self._lock = threading.Lock()

    def append(self, rows: Sequence[Mapping[str, object]]) -> None:
        """Append rows. Each must be unique within the journal, because ``read`` deduplicates them."""
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(self._schema))
        with self._lock:
            self._unmerged.append((self._write(table), table))
            if len(self._unmerged) >= 2 * FILES_PER_MERGE:
                files, tables = zip(*self._unmerged[:FILES_PER_MERGE], strict=True)
                self._write(pa.concat_tables(tables))
                del self._unmerged[:FILES_PER_MERGE]
                for file in files:
                    file.remove()

    def read(self) -> DataFrame:
        """Return all rows appended so far, deduplicated."""
        return (
            self.folder.spark.read.schema(self._schema)
            .parquet(self.folder.create().path)
            .distinct()
        )

    def _write(self, table: pa.Table) -> ManagedFile:
        buffer = io.BytesIO()
        pq.write_table(table, buffer)
        return ManagedFile(self.folder, ".parquet", buffer.getvalue())
