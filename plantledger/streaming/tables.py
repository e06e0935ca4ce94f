"""Merge-on-read result tables that a stream appends to once per batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from plantledger.operators.ranking import max_row_per_key
from plantledger.sources.published import VersionedTable, TableVersion

BATCH_ID = "batch_id"

Reducer = Callable[[DataFrame], DataFrame]


def last_write_wins(keys: Sequence[str]) -> Reducer:
    """Return a reducer that keeps the row with the highest batch id for each key."""
    return lambda df: max_row_per_key(df, keys, [BATCH_ID])


def sum_by_key(keys: Sequence[str], measures: Sequence[str]) -> Reducer:
    """Return a reducer that sums ``measures`` per key across batches."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


class MergeOnReadTable:
    """Stores the rows of all batches and merges them with ``reducer`` on read.

    A batch therefore writes only its changes and reads no existing data. Every ``compact_every``
    batches, a single job compacts the table by rewriting it with the merged rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reducer: Reducer,
        compact_every: int = 100,
    ):
        self._table = VersionedTable(spark, folder)
        self._fold = reducer
        self.compact_every = compact_every

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without writing if it is already committed."""
        version = self._table.latest()
        if version and version.properties[BATCH_ID] >= batch_id:
            return False
        if (
            version
            and version.properties[BATCH_ID] < batch_id - batch_id % self.compact_every
        ):
            compacted = self._fold(self._table.read(version))
            version = self._publish(
                version, [], compacted, version.properties[BATCH_ID]
            )
        self._publish(version, version.paths if version else [], df, batch_id)
        return True

    def read(self) -> DataFrame:
        return self._fold(self._table.read()).drop(BATCH_ID)

    def entries(self) -> DataFrame:
        return self._table.read()

    def writer(
        self, updates: DataFrame, transform: Reducer = lambda df: df
    ) -> DataStreamWriter:
        """Return a writer that transforms and appends each batch of a stateful stream's updates."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            df = transform(batch_df)
            if not self.append(df, batch_id):
                # Spark recomputes state for a retried batch, so replace its output to match.
                version = self._table.current()
                if version.properties[BATCH_ID] != batch_id:
                    raise ValueError(
                        f"the table is ahead of the stream's batch {batch_id}"
                    )
                self._publish(version, version.paths[:-1], df, batch_id)

        return updates.writeStream.outputMode("update").foreachBatch(write_batch)

    def _publish(
        self,
        previous: TableVersion | None,
        retained_paths: Sequence[str],
        df: DataFrame,
        batch_id: int,
    ) -> TableVersion:
        df = df.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))
        paths = [*retained_paths, self._table.write(df)]
        return self._table.commit(previous, paths, df.schema, {BATCH_ID: batch_id})
