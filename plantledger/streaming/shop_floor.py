"""Streaming shop floor metrics: scrap alerts and production runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter

from plantledger.functions.dates import to_microseconds, period_number
from plantledger.functions.text import cleaned
from plantledger.rules.codes import PRODUCTION, SCRAP, rule_code, rule_is
from plantledger.rules.fields import effective_plant
from plantledger.rules.messages import filter_accepted
from plantledger.sources.schemas import VERSION_TIME
from plantledger.streaming.job import BASIC_COLUMNS, StreamJob
from plantledger.streaming.state import deduplicate_stream
from plantledger.streaming.tables import MergeOnReadTable, sum_by_key


class ScrapAlerts(StreamJob):
    """Counts scrap and production bookings per plant in 24-hour windows that slide by six hours.

    A window raises an alert if it has at least ``min_scrap`` scrap bookings and their share of
    its bookings exceeds ``max_share``.
    """

    columns = BASIC_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        min_scrap: int = 3,
        max_share: float = 0.25,
    ):
        super().__init__(spark, target)
        self._min_scrap = min_scrap
        self._max_share = max_share
        reducer = sum_by_key(
            ["plant", "window_start"], ["scrap_bookings", "production_bookings"]
        )
        self._windows = MergeOnReadTable(spark, f"{target}/windows", reducer)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        bookings = (
            filter_accepted(feed)
            .filter(rule_is(*SCRAP, *PRODUCTION))
            .select(
                "id",
                VERSION_TIME,
                effective_plant().alias("plant"),
                rule_code().alias("rule"),
            )
            .dropna()
        )
        return {
            "windows": self._windows.writer(deduplicate_stream(bookings), self._count)
        }

    def result(self) -> DataFrame:
        scrap_count = col("scrap_bookings")
        total_count = scrap_count + col("production_bookings")
        alert = (scrap_count >= self._min_scrap) & (
            scrap_count > total_count * self._max_share
        )
        return self._windows.read().filter(scrap_count > 0).withColumn("alert", alert)

    @staticmethod
    def _count(bookings: DataFrame) -> DataFrame:
        is_scrap = col("rule").isin(*SCRAP)
        return (
            bookings.withColumn(
                "window_start", window(VERSION_TIME, "24 hours", "6 hours").start
            )
            .groupBy("plant", "window_start")
            .agg(
                count_if(is_scrap).alias("scrap_bookings"),
                count_if(~is_scrap).alias("production_bookings"),
            )
        )


class ProductionRuns(StreamJob):
    """Sessionizes each work center's bookings into runs, split at gaps longer than ``max_gap``.

    Bookings are pre-aggregated into time slots of length ``max_gap``, so a run can only break
    between slots. Slots are merged into runs on read, which lets a late booking bridge two runs.
    """

    columns = (*BASIC_COLUMNS, "work_center_num")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        max_gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, target)
        self._max_gap = max_gap
        self._slots = MergeOnReadTable(
            spark, f"{target}/slots", lambda df: self._combine(df, "slot")
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        keys = effective_plant().alias("plant"), cleaned("work_center_num").alias(
            "work_center"
        )
        production = filter_accepted(feed).filter(rule_is(*PRODUCTION))
        bookings = deduplicate_stream(
            production.select("id", VERSION_TIME, *keys).dropna()
        )
        return {"slots": self._slots.writer(bookings, self._into_slots)}

    def result(self) -> DataFrame:
        slot_window = Window.partitionBy("plant", "work_center").orderBy("slot")
        gap = unix_micros("started_at") - unix_micros(lag("ended_at").over(slot_window))
        sessionized = (
            self._slots.read()
            .withColumn("starts_run", gap > to_microseconds(self._max_gap))
            .withColumn("run", count_if("starts_run").over(slot_window))
        )
        return self._combine(sessionized, "run").drop("run")

    def _into_slots(self, bookings: DataFrame) -> DataFrame:
        interval_columns = {
            "slot": period_number(VERSION_TIME, self._max_gap),
            "started_at": col(VERSION_TIME),
            "ended_at": col(VERSION_TIME),
            "bookings": lit(1),
        }
        return self._combine(bookings.withColumns(interval_columns), "slot")

    @staticmethod
    def _combine(intervals: DataFrame, group_column: str) -> DataFrame:
        return intervals.groupBy("plant", "work_center", group_column).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("bookings").alias("bookings"),
        )
