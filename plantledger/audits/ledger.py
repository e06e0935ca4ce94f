"""Ledger audits: integrity checks, duplicate and outlier detection, and audit sampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from plantledger.functions.columns import is_distinct_from, floor_div, total
from plantledger.functions.dates import to_microseconds
from plantledger.functions.decimals import subtract_amounts, multiply_by_quantity
from plantledger.functions.text import cleaned
from plantledger.operators.joins import lookup
from plantledger.operators.ordered import (
    with_window_columns,
    percentile,
    compute_value_ranks,
)
from plantledger.rules.codes import rule_code
from plantledger.sources.published import publish
from plantledger.sources.schemas import (
    ACTUAL_PRICE,
    COST_USD,
    EVENT_DATE,
    LOCAL_COST,
    VERSION_TIME,
)


def _build_failure_conditions() -> dict[str, Column]:
    """Map each check name to the condition under which a row fails it."""
    price = ACTUAL_PRICE.amount
    price_usd = ACTUAL_PRICE.usd
    return {
        "repeated_id": isnotnull("copies"),
        "no_plant": isnull(cleaned("plant")),
        "no_event_date": isnull(EVENT_DATE),
        "no_version_time": isnull(VERSION_TIME),
        "unconverted_cost": isnotnull(price) & isnull(price_usd),
        "extended_cost": is_distinct_from(
            LOCAL_COST, multiply_by_quantity(price, "txn_qty")
        ),
        "extended_cost_usd": is_distinct_from(
            COST_USD, multiply_by_quantity(price_usd, "txn_qty")
        ),
        "no_hierarchy": isnotnull("plant") & isnull("hiermstr_plant_name"),
    }


def run_integrity_checks(ledger: DataFrame, target: str) -> DataFrame:
    """Publish failing ids and check names to ``<target>/exceptions``; return counts per check."""
    conditions = _build_failure_conditions()
    duplicate_ids = (
        ledger.groupBy("id").agg(count("*").alias("copies")).filter("copies > 1")
    )
    failed_checks = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    exceptions = publish(
        lookup(ledger, duplicate_ids, ["id"])
        .select("id", explode(failed_checks).alias("check_name"))
        .dropna(subset=["check_name"]),
        f"{target}/exceptions",
    )

    def summarize_check(name: str) -> Column:
        failing_id = when(col("check_name") == name, col("id"))
        return struct(
            lit(name).alias("check_name"),
            count(failing_id).alias("failed_rows"),
            F.min(failing_id).alias("first_id"),
        )

    return exceptions.agg(array(*map(summarize_check, conditions)).alias("all")).select(
        inline("all")
    )


def find_duplicate_bookings(
    ledger: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find bookings repeating another id's plant, part, rule and quantity within ``max_gap``."""
    keys = ["plant", "part_num", "rule", "txn_qty"]
    bookings = (
        ledger.withColumns({"rule": rule_code(), "booked_at": col(VERSION_TIME)})
        .select("id", "booked_at", *keys)
        .dropna()
        .filter("txn_qty != 0")
        .distinct()
    )
    lag_cols = {"earlier_id": "id", "earlier_at": "booked_at"}
    gap_micros = unix_micros("booked_at") - unix_micros("earlier_at")
    return with_window_columns(
        bookings, keys, ["booked_at", "id"], previous=lag_cols
    ).filter(
        (col("earlier_id") != col("id")) & (gap_micros <= to_microseconds(max_gap))
    )


def sample_monetary_units(ledger: DataFrame, interval: int = 10_000) -> DataFrame:
    """Sample the id at every ``interval`` dollars of cumulative absolute cost, ordered by id."""
    amounts = (
        ledger.groupBy("id")
        .agg(total(F.abs(COST_USD)).alias("amount_usd"))
        .filter("amount_usd > 0")
    )
    return (
        with_window_columns(
            amounts, [], ["id"], running={"cumulative_usd": "amount_usd"}
        )
        .withColumn("start", subtract_amounts("cumulative_usd", "amount_usd"))
        .withColumn(
            "hits", floor_div("cumulative_usd", interval) - floor_div("start", interval)
        )
        .filter("hits > 0")
        .drop("start")
    )


def find_cost_outliers(
    ledger: DataFrame, factor: int = 3, min_rows: int = 5
) -> DataFrame:
    """Find rows whose USD price is over ``factor`` times above or below the plant/part median."""
    keys = ["plant", "part_num"]
    price = ACTUAL_PRICE.usd
    priced_rows = ledger.dropna(subset=[*keys, price])
    medians = (
        compute_value_ranks(priced_rows, keys, price)
        .filter(col("group_size") >= min_rows)
        .groupBy(*keys)
        .agg(percentile(price, 50).alias("median_usd"))
        .filter("median_usd > 0")
    )
    is_high = col(price) > multiply_by_quantity("median_usd", factor)
    is_low = multiply_by_quantity(price, factor) < col("median_usd")
    return (
        lookup(priced_rows, medians, keys, "inner", where=is_high | is_low)
        .withColumn("excess", subtract_amounts(price, "median_usd"))
        .select(
            "id",
            *keys,
            price,
            "median_usd",
            when(is_high, "high").otherwise("low").alias("direction"),
            multiply_by_quantity("excess", "txn_qty").alias("impact_usd"),
        )
    )
