"""Streaming jobs that deduplicate events and track stuck transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from plantledger.functions.text import trimmed
from plantledger.rules.fields import effective_plant, signed_quantity
from plantledger.rules.messages import (
    DELIVERY_ORDER,
    filter_accepted,
    event_key,
    is_accepted,
    rejection_reason,
)
from plantledger.sources.schemas import LOAD_TIME, VERSION_TIME
from plantledger.streaming.job import BASIC_COLUMNS, StreamJob
from plantledger.streaming.tables import MergeOnReadTable, last_write_wins

# Statuses of pending or failed messages.
_STUCK_STATUSES = ("NEW", "ERROR")


class EventFeed(StreamJob):
    """Keeps the latest delivery of each event and quarantines rejected messages with a reason."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._events = MergeOnReadTable(
            spark, f"{target}/events", last_write_wins(list(event_key()))
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        delivery = struct(
            *DELIVERY_ORDER,
            effective_plant().alias("plant"),
            signed_quantity().alias("txn_qty"),
        )
        key_columns = event_key()
        events = (
            filter_accepted(feed)
            .groupBy(*(column.alias(name) for name, column in key_columns.items()))
            .agg(F.max(delivery).alias("last"))
            .select(
                *key_columns,
                "last.id",
                f"last.{LOAD_TIME}",
                "last.plant",
                "last.txn_qty",
            )
        )
        rejected = feed.withColumn("reason", rejection_reason()).filter(
            isnotnull("reason")
        )
        rejected_writer = rejected.writeStream.format("parquet").option(
            "path", f"{self.target}/rejected"
        )
        return {"events": self._events.writer(events), "rejected": rejected_writer}

    def result(self) -> DataFrame:
        return self._events.read()

    def rejected(self) -> DataFrame:
        """Return the raw rejected messages with an added ``reason`` column."""
        return self.spark.read.parquet(f"{self.target}/rejected")


class StuckMessages(StreamJob):
    """Tracks the ids whose most recently loaded message is still pending or has failed."""

    columns = BASIC_COLUMNS

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._open = MergeOnReadTable(
            spark, f"{target}/open_ids", last_write_wins(["id"])
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        status = trimmed("status").alias("status")
        plant = effective_plant().alias("plant")
        state_by_id = feed.groupBy("id").agg(
            F.max(struct(LOAD_TIME, VERSION_TIME, status, plant)).alias("current"),
            F.min(LOAD_TIME).alias("first_loaded_at"),
            bool_or(is_accepted()).alias("ever_accepted"),
            bool_or(status.isin(*_STUCK_STATUSES)).alias("ever_stuck"),
        )
        # Also write ids that are no longer stuck, so their new status drops them from the result.
        updates = state_by_id.filter("ever_stuck").select(
            "id",
            "current.status",
            "current.plant",
            "first_loaded_at",
            col(f"current.{LOAD_TIME}").alias("last_loaded_at"),
            "ever_accepted",
        )
        return {"open_ids": self._open.writer(updates)}

    def result(self) -> DataFrame:
        return self._open.read().filter(col("status").isin(*_STUCK_STATUSES))
