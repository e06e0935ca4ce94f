"""USD price conversion and extended cost calculation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from plantledger.functions.decimals import multiply_by_quantity, multiply_by_rates
from plantledger.functions.parsing import read_decimal
from plantledger.functions.text import trimmed
from plantledger.operators.intervals import (
    VALID_FROM,
    VALID_TO,
    IntervalLookup,
    is_valid_window,
)
from plantledger.rules.fields import signed_quantity, with_typed_values
from plantledger.rules.master_data import rate_intervals
from plantledger.sources.schemas import (
    ACTUAL_PRICE,
    COST_USD,
    EVENT_DATE,
    LOCAL_COST,
    PRICES,
    Price,
)


def usable_rates(intervals: DataFrame) -> DataFrame:
    """Return (currency, valid_from, valid_to, rate) for quotes with a non-empty validity period."""
    renames = {
        "cd_currency": "currency",
        "dt_effective": VALID_FROM,
        "dt_effective_out": VALID_TO,
        "pc_us_ratio": "rate",
    }
    return (
        intervals.withColumnsRenamed(renames)
        .dropna(subset=["currency"])
        .filter(is_valid_window())
    )


def build_rate_lookup(intervals: DataFrame) -> IntervalLookup:
    """Build a lookup of the effective ``rate`` (USD per currency unit) by currency and date."""
    return IntervalLookup(usable_rates(intervals), ["currency"])


def build_rate_lookup_from_quotes(fx_rates: DataFrame) -> IntervalLookup:
    """Build a rate lookup from raw FX quotes. See ``build_rate_lookup``."""
    return build_rate_lookup(rate_intervals(fx_rates))


def with_rates(
    df: DataFrame, rates: IntervalLookup, prices: Sequence[Price] = PRICES
) -> DataFrame:
    """Add the FX rate for each price's currency on the event date. USD is also looked up."""
    for price in prices:
        df = df.withColumn("_currency", trimmed(price.currency))
        df = rates.attach(df, ["_currency"], EVENT_DATE, {price.rate: "rate"})
    return df.drop("_currency")


def with_costs(df: DataFrame, prices: Sequence[Price] = PRICES) -> DataFrame:
    """Convert typed prices to USD and add extended cost (actual price times quantity).

    The USD price is rounded before multiplying. ``prices`` must include the actual price.
    """
    converted = multiply_by_rates(
        (price.amount for price in prices), (price.rate for price in prices)
    )
    usd_prices = {
        price.usd: get("_converted", index) for index, price in enumerate(prices)
    }
    extended_costs = {
        LOCAL_COST: multiply_by_quantity(ACTUAL_PRICE.amount, "txn_qty"),
        COST_USD: multiply_by_quantity(ACTUAL_PRICE.usd, "txn_qty"),
    }
    df = (
        df.withColumn("_converted", converted)
        .withColumns(usd_prices)
        .drop("_converted")
    )
    return df.withColumns(extended_costs)


def with_actual_cost(messages: DataFrame, rates: IntervalLookup) -> DataFrame:
    """Parse raw message values and add the actual price and extended cost in USD."""
    messages_with_rates = with_rates(with_typed_values(messages), rates, [ACTUAL_PRICE])
    return with_costs(messages_with_rates, [ACTUAL_PRICE])


def with_local_cost(messages: DataFrame) -> DataFrame:
    """Add a raw message's signed ``qty`` and its ``cost`` in the actual price's ``currency``."""
    parsed_cols = {
        "currency": trimmed(ACTUAL_PRICE.currency),
        "qty": signed_quantity(),
        "cost": read_decimal(ACTUAL_PRICE.amount),
    }
    return messages.withColumns(parsed_cols).withColumn(
        "cost", multiply_by_quantity("cost", "qty")
    )
