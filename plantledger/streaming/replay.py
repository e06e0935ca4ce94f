"""Backfill a streaming job from a table of historical messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from plantledger.session import default_settings, parquet_codec
from plantledger.sources.schemas import DELIVERY_KEY
from plantledger.sources.scratch import scratch_folder
from plantledger.sources.tables import Source, read_messages
from plantledger.streaming.job import BATCH_BYTES, StreamJob, read_feed

_NUM_DELIVERIES = 3
_ROWS_PER_FILE = 250_000
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_NUM_DELIVERIES + 1)
}


def replay(job: StreamJob, source: Source, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Replay all source messages through a new job and return its result.

    Regardless of the table's layout, a single scan selects the job's columns and hash-partitions
    the rows into three deliveries of small files. These land one at a time, and the job stops and
    resumes between them. Each micro-batch holds at most ``batch_bytes``, or a single larger file.
    """
    messages = read_messages(job.spark, source).selectExpr(*job.columns)
    partitioned = messages.withColumn(
        "delivery", pmod(xxhash64(*DELIVERY_KEY), _NUM_DELIVERIES)
    )
    folder = scratch_folder(job.spark)
    staging = folder / "waiting"
    landing = folder / "landing"
    with default_settings(job.spark, _CONCURRENT_WRITER_SETTINGS):
        writer = partitioned.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.parquet(
            staging.path, partitionBy="delivery", compression=parquet_codec(job.spark)
        )

    landing.make_folder()
    feed = read_feed(job.spark, f"{landing.path}/*", batch_bytes)
    for index in range(_NUM_DELIVERIES):
        delivery = staging / f"delivery={index}"
        if not delivery.exists():
            messages.limit(0).write.parquet(delivery.path)
        delivery.move_to(landing / str(index))
        job.catch_up(feed)
    folder.remove()
    return job.result()
