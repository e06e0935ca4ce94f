"""Query functions of (spark, source) that replay the message table through a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from plantledger.sources.schemas import ACTUAL_PRICE, VERSION_TIME
from plantledger.sources.scratch import new_folder
from plantledger.sources.tables import Source
from plantledger.streaming.feed import EventFeed, StuckMessages
from plantledger.streaming.ledger import LedgerStream
from plantledger.streaming.replay import replay
from plantledger.streaming.shop_floor import ProductionRuns, ScrapAlerts
from plantledger.streaming.totals import DailyWorkVariance, HourlyPlantCost
from plantledger.streaming.transit import TransitMatching


def stream_event_dedupe(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the feed to one record per business event and quarantine rejected messages."""
    return replay(EventFeed(spark, new_folder(spark, "events")), source)


def stream_stuck_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Track the transactions that are still pending or have failed."""
    return replay(StuckMessages(spark, new_folder(spark, "stuck")), source)


def stream_plant_cost_hourly(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate USD cost per plant and hour, using the latest version of each transaction."""
    job = HourlyPlantCost(spark, new_folder(spark, "hourly-cost"), source)
    return replay(job, source)


def stream_work_variance_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the variance between current and budgeted work hours per plant and day."""
    job = DailyWorkVariance(spark, new_folder(spark, "work-variance"))
    return replay(job, source)


def stream_scrap_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Monitor each plant's share of scrap bookings over a 24-hour sliding window."""
    return replay(ScrapAlerts(spark, new_folder(spark, "scrap")), source)


def stream_workcenter_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each work center's bookings into production runs."""
    return replay(ProductionRuns(spark, new_folder(spark, "runs")), source)


def stream_transit_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match shipments to the receipts that follow within 14 days."""
    job = TransitMatching(spark, new_folder(spark, "transit"))
    return replay(job, source)
