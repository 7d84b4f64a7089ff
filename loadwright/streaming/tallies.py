"""Incremental aggregation over a stream, deduplicating rows no matter how late they arrive.

Late rows must not be dropped, so there is no watermark that would let Spark evict streaming state.
Deduplication state is stored in a table instead. The state and aggregate tables are both partitioned,
so a micro-batch reads only the partitions its rows belong to and overwrites only the affected aggregate partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from loadwright.loader import Loader
from loadwright.operators.keys import find_new_rows
from loadwright.operators.merge import Transform
from loadwright.sources.lake import Lake
from loadwright.sources.store import make_idempotency_key
from loadwright.streaming.batches import for_each_batch, should_compact

# Partition column of the tables maintained by streaming queries.
SLICE_COLUMN = "slice"


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate ``table`` in the lake and the transforms that update it from each micro-batch.

    * ``counted`` selects the rows to deduplicate, projected to their non-null key columns.
    * ``figures`` computes partial aggregates from the previously unseen rows and the full batch.
    * ``total`` merges the partial aggregates with the table's existing rows.
    * ``counted_slice`` and ``total_slice`` are SQL partition expressions for a state row and an aggregate key.
    """

    table: str
    counted: Transform
    figures: Callable[[DataFrame, DataFrame], DataFrame]
    total: Transform
    counted_slice: str
    total_slice: str

    def follow(
        self, loader: Loader, df: DataFrame, every_minutes: float | None = None
    ) -> StreamingQuery:
        """Start a streaming query that keeps the table up to date. Replaying a micro-batch is idempotent."""
        lake, keys = loader.lake, self._marks(df)
        lake.table(self._seen_table).ensure(keys.schema, [SLICE_COLUMN])
        lake.table(self.table).ensure(
            self._placed(self.total(self.figures(keys, df))).schema, [SLICE_COLUMN]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # If the checkpoint is lost, batch IDs restart at 0, but under a new query ID.
            query_id = loader.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            lake.once(
                make_idempotency_key(self.table, query_id, batch_id),
                partial(self._add, batch_df),
            )
            if should_compact(batch_id):
                lake.table(self._seen_table).compact(self._marks(batch_df))

        return for_each_batch(
            df, process_batch, loader.checkpoint(self.table), every_minutes
        )

    @property
    def _seen_table(self) -> str:
        return f"{self.table}_seen"

    def _marks(self, df: DataFrame) -> DataFrame:
        return self.counted(df).withColumn(SLICE_COLUMN, expr(self.counted_slice))

    def _placed(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(SLICE_COLUMN, expr(self.total_slice))

    def _add(self, batch_df: DataFrame, lake: Lake) -> None:
        state = lake.table(self._seen_table)
        target = lake.table(self.table)
        keys = self._marks(batch_df)
        with state.fetch(
            find_new_rows(keys, state.read_keys(keys.columns, keys), keys.columns)
        ) as new_keys:
            deltas_df = self._placed(self.figures(new_keys.rows, batch_df))
            combined_df = target.partitions_with(deltas_df).unionByName(
                deltas_df, allowMissingColumns=True
            )
            with target.fetch(self._placed(self.total(combined_df))) as updated_totals:
                target.overwrite_partitions(updated_totals)
            if new_keys.count:
                state.append(new_keys)
