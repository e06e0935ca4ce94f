"""Match inter-plant shipments to their receipts, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from plantledger.functions.columns import floor_div
from plantledger.functions.dates import to_microseconds
from plantledger.functions.text import cleaned
from plantledger.operators.joins import lookup
from plantledger.operators.ordered import with_window_columns
from plantledger.rules.codes import RECEIPT, SHIPMENT, rule_is
from plantledger.rules.messages import filter_accepted
from plantledger.sources.files import Location
from plantledger.sources.schemas import VERSION_TIME
from plantledger.sources.scratch import materialize, scratch_scope
from plantledger.streaming.job import BASIC_COLUMNS, StreamJob
from plantledger.streaming.tables import MergeOnReadTable, last_write_wins

_CONSIGNMENT_KEY = ("notice", "part_base")
_SHIPMENT_KEY = ("id", "shipped_at", *_CONSIGNMENT_KEY)


def match_receipts(
    shipments: DataFrame, receipts: DataFrame, max_delay: int
) -> DataFrame:
    """Count distinct receipt ids within ``max_delay`` after each shipment, without a range join.

    Both inputs have notice, part_base, id and ``at``; ``at`` and ``max_delay`` are in microseconds.
    A sweep line runs backwards in time, adding each id at its receipt and removing it once that is
    out of range. Each shipment takes its count and nearest receipt from the running values.
    """
    # An id's versions within one period form a contiguous interval, and each id has few periods.
    period_window = Window.partitionBy(*_CONSIGNMENT_KEY, "id").orderBy("period")
    expires_at = greatest(col("first") - max_delay - 1, lag("last").over(period_window))
    count_deltas = (
        receipts.groupBy(
            *_CONSIGNMENT_KEY, "id", floor_div("at", max_delay).alias("period")
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("leaves_at", expires_at)
        .selectExpr(*_CONSIGNMENT_KEY, "stack(2, last, 1, leaves_at, -1) AS (at, step)")
    )
    arrivals = receipts.selectExpr(
        *_CONSIGNMENT_KEY, "at", "0 AS step", "at AS arrival"
    )
    sweep_events = (
        count_deltas.unionByName(arrivals, allowMissingColumns=True)
        .unionByName(shipments.withColumn("step", lit(0)), allowMissingColumns=True)
        .groupBy(*_CONSIGNMENT_KEY, "at", "id")
        .agg(F.sum("step").alias("step"), F.max("arrival").alias("arrival"))
        .withColumn("backwards", -col("at"))
    )
    # Only shipments have an id here. Nulls sort first, so receipts precede shipments on ties.
    running_totals = with_window_columns(
        sweep_events,
        _CONSIGNMENT_KEY,
        ["backwards", "id"],
        running={"receipts": "step"},
        previous={"next_arrival": "arrival"},
    )
    first_received = when(col("receipts") > 0, timestamp_micros("next_arrival"))
    return (
        running_totals.filter(isnotnull("id"))
        .withColumns(
            {"shipped_at": timestamp_micros("at"), "first_received_at": first_received}
        )
        .select(*_SHIPMENT_KEY, "receipts", "first_received_at")
    )


class TransitMatching(StreamJob):
    """Matches each shipment to receipts with the same notice and part up to ``max_delay`` later.

    A batch rematches only the shipments that its own shipments and receipts can affect. It looks
    them up in ``<target>/legs``, a Parquet table partitioned into ``max_delay`` periods, reading
    only its own and adjacent partitions. A stream-stream join would produce every pair.
    """

    columns = (*BASIC_COLUMNS, "adv_shipping_notice_num", "part_base_num")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        max_delay: timedelta = timedelta(days=14),
    ):
        super().__init__(spark, target)
        self._reach = to_microseconds(max_delay)
        self._legs = Location(spark, f"{target}/legs")
        self._matches = MergeOnReadTable(
            spark, f"{target}/matches", last_write_wins(_SHIPMENT_KEY)
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        legs = (
            filter_accepted(feed)
            .filter(rule_is(SHIPMENT, RECEIPT))
            .select(
                cleaned("adv_shipping_notice_num").alias("notice"),
                cleaned("part_base_num").alias("part_base"),
                "id",
                unix_micros(VERSION_TIME).alias("at"),
                rule_is(SHIPMENT).alias("is_shipment"),
            )
            .dropna()
        )
        return {"matches": legs.writeStream.foreachBatch(self.process)}

    def process(self, legs: DataFrame, batch_id: int) -> None:
        """Idempotently process one micro-batch of shipments and receipts."""
        with scratch_scope():
            legs = materialize(legs.distinct())
            # A retried batch appends duplicates, which is safe because matching deduplicates them.
            legs_with_period = legs.withColumn("period", floor_div("at", self._reach))
            legs_with_period.hint("rebalance", "period").write.parquet(
                self._legs.path, "append", "period"
            )
            affected_ranges = legs.groupBy(*_CONSIGNMENT_KEY).agg(
                (F.min("at") - self._reach).alias("since"), F.max("at").alias("until")
            )
            in_range = col("at").between(col("since"), col("until") + self._reach)
            candidates = lookup(
                self.legs_around(legs_with_period),
                affected_ranges,
                _CONSIGNMENT_KEY,
                "inner",
                where=in_range,
            )
            shipments = candidates.filter("is_shipment AND at <= until").select(
                *_CONSIGNMENT_KEY, "id", "at"
            )
            matches = match_receipts(
                shipments, candidates.filter("NOT is_shipment"), self._reach
            )
            self._matches.append(matches, batch_id)

    def legs_around(self, legs: DataFrame) -> DataFrame:
        """Read the stored legs in these rows' periods and the adjacent ones.

        Collecting the periods is safe because their number is bounded by the date range.
        """
        periods = (
            legs.selectExpr("explode(sequence(period - 1, period + 1))")
            .distinct()
            .collect()
        )
        folders = (self._legs / f"period={period}" for (period,) in periods)
        reader = self.spark.read.schema(legs.drop("period").schema)
        return reader.parquet(*(folder.path for folder in folders if folder.exists()))

    def result(self) -> DataFrame:
        return self._matches.read()
