"""Unit cost trends per part."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    exp,
    log,
    try_divide,
    unix_date,
    var_pop,
)

from plantledger.sources.schemas import ACTUAL_PRICE, EVENT_DATE


def fit_price_trends(
    ledger: DataFrame, min_days: int = 5, min_span_days: int = 90
) -> DataFrame:
    """Regress log USD price on time for each part with sufficient price history.

    ``factor_30d`` is the 30-day growth factor and ``fitted_cost_usd`` is the latest fitted price.
    """
    day = unix_date(EVENT_DATE)
    log_price = log(ACTUAL_PRICE.usd)
    slope = try_divide(covar_pop(log_price, day), var_pop(day))
    fitted_log_price = avg(log_price) + slope * (F.max(day) - avg(day))
    return (
        ledger.filter(col(ACTUAL_PRICE.usd) > 0)
        .dropna(subset=["part_num", EVENT_DATE])
        .groupBy("part_num")
        .agg(
            count("*").alias("observations"),
            exp(30 * slope).alias("factor_30d"),
            exp(fitted_log_price).alias("fitted_cost_usd"),
            count_distinct(day).alias("days"),
            (F.max(day) - F.min(day)).alias("span"),
        )
        .filter((col("days") >= min_days) & (col("span") >= min_span_days))
        .drop("days", "span")
    )
