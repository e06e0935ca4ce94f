"""Reports on currency exposure and the effect of exchange rate changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from plantledger.functions.columns import all_of, total
from plantledger.functions.decimals import (
    subtract_amounts,
    multiply_by_quantity,
    multiply_by_rate,
)
from plantledger.functions.text import trimmed
from plantledger.operators.intervals import VALID_FROM, VALID_TO
from plantledger.operators.joins import lookup
from plantledger.rules.codes import event_month
from plantledger.rules.costing import usable_rates
from plantledger.rules.master_data import rate_intervals
from plantledger.sources.schemas import ACTUAL_PRICE, COST_USD, PRICES


def exposure(ledger: DataFrame) -> DataFrame:
    """Return the local, USD and unconverted value per price type, currency and month."""
    price_structs = [
        struct(
            lit(price.kind).alias("cost_kind"),
            col(price.currency).alias("code"),
            col(price.amount).alias("local"),
            col(price.usd).alias("usd"),
        )
        for price in PRICES
    ]
    local_value = multiply_by_quantity("local", "txn_qty")
    return (
        ledger.filter(isnotnull("txn_qty"))
        .select(event_month(), "txn_qty", inline(array(*price_structs)))
        .filter(isnotnull("local"))
        .groupBy("cost_kind", trimmed("code").alias("currency"), "month")
        .agg(
            count("*").alias("entries"),
            total(local_value).alias("local_value"),
            total(multiply_by_quantity("usd", "txn_qty")).alias("usd_value"),
            total(local_value, where=isnull("usd")).alias("unconverted_value"),
        )
    )


def at_constant_rates(
    ledger: DataFrame, fx_rates: DataFrame, budget_date: date
) -> DataFrame:
    """Compare each plant's monthly cost as booked and at the rates in effect on ``budget_date``."""
    budget_rates = (
        usable_rates(rate_intervals(fx_rates))
        .filter((col(VALID_FROM) <= budget_date) & (col(VALID_TO) > budget_date))
        .select("currency", "rate")
    )
    is_complete = all_of(
        map(isnotnull, ["rate", ACTUAL_PRICE.amount, "txn_qty", COST_USD])
    )
    transactions = ledger.withColumn("currency", trimmed(ACTUAL_PRICE.currency))
    return (
        lookup(transactions, budget_rates, ["currency"])
        .withColumn("budget_price", multiply_by_rate(ACTUAL_PRICE.amount, "rate"))
        .groupBy("plant", event_month())
        .agg(
            total(COST_USD, where=is_complete).alias("actual_usd"),
            total(
                multiply_by_quantity("budget_price", "txn_qty"), where=is_complete
            ).alias("constant_usd"),
            count_if(~is_complete).alias("skipped_rows"),
        )
        .withColumn("fx_effect_usd", subtract_amounts("actual_usd", "constant_usd"))
        .select(
            "plant",
            "month",
            "actual_usd",
            "constant_usd",
            "fx_effect_usd",
            "skipped_rows",
        )
    )
