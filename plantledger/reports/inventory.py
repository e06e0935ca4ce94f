"""Inventory reports: stock balances, valuation and cycle count accuracy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from plantledger.functions.columns import is_distinct_from, safe_divide, total
from plantledger.functions.dates import OPEN_END_DATE
from plantledger.functions.decimals import subtract_amounts, multiply_by_quantity
from plantledger.functions.text import cleaned
from plantledger.operators.intervals import VALID_FROM, VALID_TO, next_interval_start
from plantledger.operators.joins import lookup
from plantledger.operators.ordered import with_window_columns
from plantledger.operators.ranking import max_row_per_key
from plantledger.rules import codes
from plantledger.rules.codes import event_month, rule_is
from plantledger.rules.master_data import current_parts
from plantledger.sources.schemas import (
    ACTUAL_PRICE,
    COST_USD,
    EVENT_DATE,
    PART_FIELDS,
    VERSION_TIME,
)

_STOCK_KEY = ("plant", "part_num")

# Returns, counts and adjustments are stored with their sign; shipments and scrap are not.
_SUPPLYING_RULES = (codes.RECEIPT, *codes.PRODUCTION)
_SIGNED_RULES = (codes.RETURN, codes.CYCLE_COUNT, codes.ADJUSTMENT)
_OUTGOING_RULES = (codes.SHIPMENT, *codes.SCRAP)

_FLOWS = {
    "received_usd": (codes.RECEIPT, codes.RETURN),
    "produced_usd": codes.PRODUCTION,
    "shipped_usd": (codes.SHIPMENT,),
    "scrapped_usd": codes.SCRAP,
    "adjusted_usd": (codes.CYCLE_COUNT, codes.ADJUSTMENT),
}


def _is_stock_movement() -> Column:
    return rule_is(*_SUPPLYING_RULES, *_SIGNED_RULES, *_OUTGOING_RULES)


def _movement_quantity() -> Column:
    return when(rule_is(*_OUTGOING_RULES), -col("txn_qty")).otherwise(col("txn_qty"))


def _stock_movements(ledger: DataFrame) -> DataFrame:
    """Filter to stock movements and add the signed quantity as ``movement``."""
    return (
        ledger.filter(_is_stock_movement())
        .dropna(subset=[*_STOCK_KEY, "txn_qty", EVENT_DATE])
        .withColumn("movement", _movement_quantity())
        .withColumnRenamed(EVENT_DATE, "day")
    )


def daily_balance(ledger: DataFrame) -> DataFrame:
    """Return units in and out per plant, part and day, with the running and minimum balance."""
    movement = col("movement")
    running_window = Window.partitionBy(*_STOCK_KEY).orderBy("day")
    return (
        _stock_movements(ledger)
        .groupBy(*_STOCK_KEY, "day")
        .agg(
            total(movement, where=movement > 0).alias("in_qty"),
            total(-movement, where=movement < 0).alias("out_qty"),
        )
        .withColumn(
            "balance_qty", F.sum(col("in_qty") - col("out_qty")).over(running_window)
        )
        .withColumn("lowest_balance_qty", F.min("balance_qty").over(running_window))
    )


def rollforward(ledger: DataFrame) -> DataFrame:
    """Build the monthly inventory rollforward per plant, valued at each part's latest price.

    Value changes are computed only for months in which a part has rows. Their cumulative sum
    carries inactive parts forward without generating a row for every part and month.
    """
    price = ACTUAL_PRICE.usd
    part_window = Window.partitionBy(*_STOCK_KEY).orderBy("month")
    plant_window = Window.partitionBy("plant").orderBy("month")
    sum_cols = [*_FLOWS, "moved", "unpriced_rows", "value", "old_value"]
    return (
        ledger.dropna(subset=[*_STOCK_KEY, EVENT_DATE])
        .withColumn("movement", when(_is_stock_movement(), _movement_quantity()))
        .withColumn("moved", multiply_by_quantity(price, "movement"))
        .groupBy(*_STOCK_KEY, event_month())
        .agg(
            *(
                total("moved", where=rule_is(*rules)).alias(name)
                for name, rules in _FLOWS.items()
            ),
            total("moved").alias("moved"),
            total("movement").alias("movement"),
            count_if(isnotnull("movement") & isnull(price)).alias("unpriced_rows"),
            F.max(when(isnotnull(price), struct(EVENT_DATE, "id", price))).alias(
                "priced"
            ),
        )
        .withColumn("stock", F.sum("movement").over(part_window))
        .withColumn("price", F.max("priced").over(part_window)[price])
        .withColumn("value", multiply_by_quantity("price", "stock"))
        .withColumn("old_value", lag("value").over(part_window))
        .groupBy("plant", "month")
        .agg(*(total(name).alias(name) for name in sum_cols))
        .withColumn("change", subtract_amounts("value", "old_value"))
        .withColumn("closing_usd", F.sum("change").over(plant_window))
        .select(
            "plant",
            "month",
            subtract_amounts("closing_usd", "change").alias("opening_usd"),
            *_FLOWS,
            subtract_amounts("change", "moved").alias("revaluation_usd"),
            "closing_usd",
            "unpriced_rows",
        )
    )


def _remaining_layers(ledger: DataFrame) -> DataFrame:
    """Return FIFO layers (receipts and production) with their remaining quantity as ``left``."""
    is_layer = rule_is(*_SUPPLYING_RULES) & (col("movement") > 0)
    layer_order = ["day", "id", ACTUAL_PRICE.usd]
    # Non-layer movements are aggregated into one row per stock key, with ``units`` of zero.
    layers = (
        _stock_movements(ledger)
        .groupBy(
            *_STOCK_KEY,
            *(when(is_layer, col(name)).alias(name) for name in layer_order),
        )
        .agg(
            F.sum("movement").alias("movement"),
            total("movement", where=is_layer).alias("units"),
        )
    )
    layers_with_totals = with_window_columns(
        layers,
        _STOCK_KEY,
        layer_order,
        running={"supplied_so_far": "units"},
        overall={"supplied": "units", "balance": "movement"},
    )
    on_hand = greatest(least("balance", "supplied"), lit(0))
    consumed = col("supplied") - on_hand
    remaining = greatest(least("units", col("supplied_so_far") - consumed), lit(0))
    return layers_with_totals.withColumn("left", remaining)


def _stock_aggregates() -> list[Column]:
    return [
        total("left").alias("on_hand_qty"),
        total(multiply_by_quantity(ACTUAL_PRICE.usd, "left")).alias("value_usd"),
        total("left", where=isnull(ACTUAL_PRICE.usd)).alias("unpriced_qty"),
    ]


def fifo_valuation(ledger: DataFrame) -> DataFrame:
    """Value on-hand stock per plant and part using FIFO."""
    oldest_day = F.min(when(col("left") > 0, col("day"))).alias("oldest_day")
    return (
        _remaining_layers(ledger)
        .groupBy(*_STOCK_KEY)
        .agg(*_stock_aggregates(), oldest_day)
    )


def aging(
    ledger: DataFrame, as_of: date, bands: Sequence[int] = (30, 90, 180, 360)
) -> DataFrame:
    """Group each plant's closing stock on ``as_of`` by age; ``bands`` are lower bounds in days."""
    age = datediff(lit(as_of), "day")
    band = greatest(lit(0), *(when(age >= days, days) for days in bands))
    return (
        _remaining_layers(ledger.filter(col(EVENT_DATE) <= as_of))
        .filter(col("left") > 0)
        .groupBy("plant", band.alias("min_age_days"))
        .agg(count_distinct("part_num").alias("parts"), *_stock_aggregates())
    )


def cost_history(ledger: DataFrame) -> DataFrame:
    """Build an effective-dated history of the daily closing unit price per plant and part."""
    price_cols = ["currency", ACTUAL_PRICE.amount]
    priced_rows = ledger.withColumn("currency", cleaned(ACTUAL_PRICE.currency)).dropna(
        subset=[*_STOCK_KEY, EVENT_DATE, *price_cols]
    )
    closing_prices = max_row_per_key(
        priced_rows,
        [*_STOCK_KEY, EVENT_DATE],
        [VERSION_TIME, "id", ACTUAL_PRICE.amount, "currency"],
    )
    window = Window.partitionBy(*_STOCK_KEY).orderBy(EVENT_DATE)
    valid_to = coalesce(next_interval_start(_STOCK_KEY, VALID_FROM), lit(OPEN_END_DATE))
    return (
        closing_prices.withColumn(
            "is_new",
            is_distinct_from(
                struct(*price_cols), lag(struct(*price_cols)).over(window)
            ),
        )
        .withColumn("period", count_if("is_new").over(window))
        .groupBy(*_STOCK_KEY, "period", *price_cols)
        .agg(F.min(EVENT_DATE).alias(VALID_FROM), count("*").alias("days_seen"))
        .select(
            *_STOCK_KEY, VALID_FROM, valid_to.alias(VALID_TO), *price_cols, "days_seen"
        )
    )


def abc_classes(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per plant, based on the cumulative value share of higher-ranked parts."""
    parts = (
        ledger.dropna(subset=list(_STOCK_KEY))
        .groupBy(*_STOCK_KEY)
        .agg(total(F.abs(COST_USD)).alias("value_usd"))
        .withColumns({"largest_first": -col("value_usd"), "one": lit(1)})
    )
    ranked = with_window_columns(
        parts,
        ["plant"],
        ["largest_first", "part_num"],
        running={"position": "one", "so_far": "value_usd"},
        overall={"plant_usd": "value_usd"},
    ).withColumn("before", subtract_amounts("so_far", "value_usd"))

    def is_prior_share_below(percent: int) -> Column:
        return multiply_by_quantity("before", 100) < multiply_by_quantity(
            "plant_usd", percent
        )

    abc_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked.select(
        *_STOCK_KEY,
        "value_usd",
        "position",
        abc_class.otherwise("C").alias("abc_class"),
        safe_divide("so_far", "plant_usd").alias("cumulative_share"),
    )


def count_accuracy(ledger: DataFrame) -> DataFrame:
    """Compute cycle count accuracy against book inventory per plant, analyst and month."""
    counts = count("difference")
    exact_counts = count_if(col("difference") == 0)
    return (
        ledger.filter(rule_is(codes.CYCLE_COUNT))
        .withColumn("difference", F.abs("part_four_wall_variance_qty"))
        .groupBy("plant", "cycle_check_analyst", event_month())
        .agg(
            counts.alias("counts"),
            exact_counts.alias("exact_counts"),
            safe_divide(exact_counts, counts).alias("accuracy"),
            total("difference").alias("abs_variance_qty"),
            total(multiply_by_quantity(ACTUAL_PRICE.usd, "difference")).alias(
                "abs_variance_usd"
            ),
            total("verification_cnt").alias("checks"),
            total("verification_crct_cnt").alias("corrected_checks"),
        )
    )


def slow_movers(
    ledger: DataFrame, part_master: DataFrame, as_of: date, min_idle_days: int = 90
) -> DataFrame:
    """Find parts valid at a plant on ``as_of``, idle at least ``min_idle_days`` or never moved."""
    keys = ["plant", *PART_FIELDS]
    valid_parts = (
        current_parts(part_master)
        .filter(
            (col("effective_in_date") <= as_of) & (col("effective_out_date") > as_of)
        )
        .select(col("gsdb_site_code").alias("plant"), *PART_FIELDS)
        .filter(isnotnull("plant"))
        .distinct()
    )
    last_movements = (
        ledger.filter((col(EVENT_DATE) < as_of) & (col("txn_qty") != 0))
        .groupBy(*keys)
        .agg(F.max(EVENT_DATE).alias("last_moved_on"))
    )
    return (
        lookup(valid_parts, last_movements, keys, nulls_match=True)
        .withColumn("idle_days", datediff(lit(as_of), "last_moved_on"))
        .filter(isnull("idle_days") | (col("idle_days") >= min_idle_days))
    )
