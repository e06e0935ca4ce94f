"""Model query entry points, each taking (spark, source)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantledger.models.drift import fit_price_trends
from plantledger.models.forecast import forecast_output
from plantledger.models.reject_risk import score_receipts
from plantledger.models.segments import segment_parts
from plantledger.sources.tables import Source, read_ledger


def receipt_reject_risk(
    spark: SparkSession, source: Source, score_from: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict each recent receipt's rejection probability, training on earlier receipts."""
    return score_receipts(read_ledger(spark, source), score_from)


def plant_output_forecast(
    spark: SparkSession, source: Source, first_day: date = date(2025, 5, 4)
) -> DataFrame:
    """Forecast four weeks of daily production per plant, alongside actuals."""
    return forecast_output(read_ledger(spark, source), first_day)


def unit_cost_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the trend in each part's USD unit cost."""
    return fit_price_trends(read_ledger(spark, source))


def part_usage_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster parts into five segments by activity, value and scrap share."""
    return segment_parts(read_ledger(spark, source))
