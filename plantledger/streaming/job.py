"""Shared streaming infrastructure: the feed reader and the job lifecycle."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantledger.session import default_settings
from plantledger.sources.schemas import DELIVERY_KEY, MESSAGE_SCHEMA
from plantledger.sources.scratch import tracked_scratch

T = TypeVar("T")

BATCH_BYTES = 1 << 30

# Columns needed to identify a delivery, check whether it is accepted, and resolve its plant.
BASIC_COLUMNS = (
    *DELIVERY_KEY,
    "status",
    "source_business_date",
    "txn_rule_code",
    "plant",
    "gsdb_shipped_from_code",
)

# State is never evicted, so store it on disk with RocksDB rather than in the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream messages from the Parquet files in a landing folder or its partitions."""
    options = {
        "maxBytesPerTrigger": batch_bytes,
        # By default, Spark skips files that are more than a week older than the latest one.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(folder)


def cache_with_ttl(loader: Callable[[], T], ttl: timedelta) -> Callable[[], T]:
    """Cache the result of ``loader``. After ``ttl``, delete its scratch folders and reload."""
    value, scratch_folders, expires_at = None, [], float("-inf")

    def get_or_load() -> T:
        nonlocal value, scratch_folders, expires_at
        if time.monotonic() >= expires_at:
            for folder in scratch_folders:
                folder.remove()
            with tracked_scratch() as scratch_folders:
                value, expires_at = loader(), time.monotonic() + ttl.total_seconds()
        return value

    return get_or_load


class StreamJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoints under ``target``."""

    # The message columns that the job reads.
    columns: tuple[str, ...] = tuple(MESSAGE_SCHEMA.names)
    # Jobs whose query plan embeds master data restart at this interval to reload it.
    restart_after: timedelta = timedelta.max

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    @abstractmethod
    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, feed: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        with default_settings(feed.sparkSession, _STATE_SETTINGS):
            return [
                writer.option("checkpointLocation", f"{self.target}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(feed).items()
            ]

    def run(self, feed: DataFrame, **trigger: Any) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        while not self._wait(self.start(feed, **trigger)):
            continue

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available data, then stop."""
        self.run(feed, availableNow=True)

    def _wait(self, queries: list[StreamingQuery]) -> bool:
        """Wait for the queries. Return True if they finished, False if stopped for a restart."""
        restart_at = time.monotonic() + self.restart_after.total_seconds()
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                if time.monotonic() >= restart_at and all(
                    query.lastProgress for query in queries
                ):
                    return False
            return True
        finally:
            for query in queries:
                query.stop()
