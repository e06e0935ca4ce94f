"""Daily production forecasts per plant."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from plantledger.functions.columns import safe_divide
from plantledger.operators.joins import lookup
from plantledger.rules.codes import PRODUCTION, rule_is
from plantledger.sources.schemas import EVENT_DATE
from plantledger.sources.scratch import materialize

# Exponential decay with a half-life of one quarter (13 weeks).
_WEEKLY_DECAY = 0.5 ** (1 / 13)
# Number of recent bookings at which the plant and global weekly patterns get equal weight.
_BOOKINGS_FOR_OWN_PATTERN = 2_000


def _estimate_weekday_rates(history: DataFrame) -> DataFrame:
    """Estimate the quantity per plant and ``weekday`` from days with a negative ``offset``.

    The plant's weighted weekday mean is noisy for small plants, so it is shrunk toward the
    global weekly pattern scaled to the plant's level.
    """
    decay = lit(_WEEKLY_DECAY)
    weekday = col("weekday")
    weight = F.pow(decay, floor((-col("offset") - 1) / 7))
    observed = history.groupBy("plant", pmod("offset", 7).alias("weekday")).agg(
        F.sum(weight * col("qty")).alias("qty"),
        F.sum(weight * col("bookings")).alias("bookings"),
    )
    # Days without bookings count as zero output: the weights of all weeks since the plant's first
    # booking form a geometric series.
    weeks = floor((weekday - col("first_offset")) / 7)
    exposure = (
        history.groupBy("plant")
        .agg(F.min("offset").alias("first_offset"))
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .withColumn("days", (1 - F.pow(decay, weeks)) / (1 - decay))
    )
    stats = lookup(exposure, observed, ["plant", "weekday"]).fillna(
        0, ["qty", "bookings"]
    )
    global_rates = stats.groupBy("weekday").agg(
        safe_divide(F.sum("qty"), F.sum("days")).alias("pattern")
    )

    window = Window.partitionBy("plant")
    plant_qty = F.sum("qty").over(window)
    bookings = F.sum("bookings").over(window)
    level = safe_divide(plant_qty, F.sum(col("days") * col("pattern")).over(window))
    prior = coalesce(
        level * col("pattern"), safe_divide(plant_qty, F.sum("days").over(window))
    )
    plant_mean = coalesce(safe_divide("qty", "days"), prior)
    plant_weight = bookings / (bookings + _BOOKINGS_FOR_OWN_PATTERN)
    expected = greatest(
        plant_weight * plant_mean + (1 - plant_weight) * prior, lit(0.0)
    )
    return lookup(stats, global_rates, ["weekday"]).select(
        "plant", "weekday", expected.alias("expected")
    )


def forecast_output(ledger: DataFrame, first_day: date, weeks: int = 4) -> DataFrame:
    """Forecast daily output from bookings before ``first_day`` and include actual quantities."""
    daily = materialize(
        ledger.filter(rule_is(*PRODUCTION))
        .dropna(subset=["plant", "txn_qty", EVENT_DATE])
        .groupBy("plant", datediff(EVENT_DATE, lit(first_day)).alias("offset"))
        .agg(F.sum("txn_qty").alias("qty"), count("*").alias("bookings"))
    )
    offsets = sequence("weekday", lit(7 * weeks - 1), lit(7))
    forecast = _estimate_weekday_rates(daily.filter("offset < 0")).withColumn(
        "offset", explode(offsets)
    )
    return lookup(forecast, daily, ["plant", "offset"]).select(
        "plant",
        date_add(lit(first_day), "offset").alias("day"),
        zeroifnull("qty").alias("actual_qty"),
        col("expected").alias("forecast_qty"),
    )
