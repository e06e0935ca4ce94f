"""Supply reports: supplier receipts and interplant shipments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    when,
)

from plantledger.functions.columns import all_of, safe_divide, total
from plantledger.functions.decimals import subtract_amounts, multiply_by_quantity
from plantledger.functions.parsing import read_date
from plantledger.functions.text import cleaned
from plantledger.operators.joins import lookup
from plantledger.operators.ordered import percentile
from plantledger.rules.codes import (
    RECEIPT,
    RETURN,
    SHIPMENT,
    event_month,
    is_rejected,
    rule_is,
)
from plantledger.rules.enrichment import deduplicate_sites
from plantledger.sources.schemas import ACTUAL_PRICE, COST_USD, EVENT_DATE

# Holds the sender for receipts but the receiver for shipments, which are booked to the sender.
_COUNTERPARTY_SITE = "gsdb_shipped_from_code"


def order_price_variance(ledger: DataFrame) -> DataFrame:
    """Receipts at purchase order price against actual cost, per plant, supplier and month."""
    order_price = "po_unit_cost_amt_usd"
    return (
        ledger.filter(rule_is(RECEIPT))
        .dropna(subset=["txn_qty", order_price, ACTUAL_PRICE.usd])
        .groupBy("plant", col(_COUNTERPARTY_SITE).alias("supplier"), event_month())
        .agg(
            count("*").alias("receipts"),
            total(multiply_by_quantity(order_price, "txn_qty")).alias("order_usd"),
            total(multiply_by_quantity(ACTUAL_PRICE.usd, "txn_qty")).alias(
                "actual_usd"
            ),
        )
        .withColumn("variance_usd", subtract_amounts("order_usd", "actual_usd"))
        .withColumn("variance_ratio", safe_divide("variance_usd", "actual_usd"))
    )


def transfer_values(ledger: DataFrame) -> DataFrame:
    """Compare the transfer value and customs value of interplant shipments per route and month."""
    transfer_price = "tp_unit_cost_amt_usd"
    customs_price = "cusinv_cost_amt_usd"
    is_complete = all_of(map(isnotnull, [transfer_price, customs_price, "txn_qty"]))
    return (
        ledger.filter(rule_is(SHIPMENT))
        .withColumn("unit_gap", subtract_amounts(customs_price, transfer_price))
        .withColumnsRenamed({"plant": "sender", _COUNTERPARTY_SITE: "receiver"})
        .groupBy("sender", "receiver", event_month())
        .agg(
            count("*").alias("shipments"),
            total("txn_qty").alias("qty"),
            total(multiply_by_quantity(transfer_price, "txn_qty")).alias(
                "transfer_usd"
            ),
            total(multiply_by_quantity(customs_price, "txn_qty")).alias("customs_usd"),
            total(multiply_by_quantity("unit_gap", "txn_qty")).alias("gap_usd"),
            count_if(~is_complete).alias("incomplete_rows"),
        )
    )


def match_shipments(ledger: DataFrame) -> DataFrame:
    """Reconcile shipped and received quantities per shipping notice, part and route.

    A single aggregation covers both sides, avoiding self-join fan-out on notices with many rows.
    """
    is_shipment = rule_is(SHIPMENT)
    plant = col("plant")
    counterparty = col(_COUNTERPARTY_SITE)
    keys = {
        "notice": cleaned("adv_shipping_notice_num"),
        "part_num": col("part_num"),
        "sender": when(is_shipment, plant).otherwise(counterparty),
        "receiver": when(is_shipment, counterparty).otherwise(plant),
    }
    shipped = total("txn_qty", where=is_shipment)
    received = total("txn_qty", where=~is_shipment)
    outcome = (
        when(bool_and(is_shipment), "in_transit")
        .when(received == shipped, "matched")
        .when(received < shipped, "short")
        .otherwise("over")
    )
    return (
        ledger.filter(rule_is(SHIPMENT, RECEIPT))
        .withColumns(keys)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            shipped.alias("shipped_qty"),
            received.alias("received_qty"),
            F.min(when(is_shipment, col(EVENT_DATE))).alias("shipped_on"),
            F.max(when(~is_shipment, col(EVENT_DATE))).alias("received_on"),
            outcome.alias("outcome"),
            bool_or(is_shipment).alias("was_shipped"),
        )
        .filter("was_shipped")
        .drop("was_shipped")
    )


def scorecard(ledger: DataFrame, sites: DataFrame) -> DataFrame:
    """Summarize receipts, rejects, returns and median transit days per supplier."""
    is_receipt = rule_is(RECEIPT)
    transit_days = when(is_receipt, datediff(EVENT_DATE, read_date("shipment_date")))
    transit_histogram = (
        ledger.filter(rule_is(RECEIPT, RETURN))
        .withColumns(
            {"supplier": cleaned(_COUNTERPARTY_SITE), "transit_days": transit_days}
        )
        .filter(isnotnull("supplier"))
        .groupBy("supplier", "transit_days")
        .agg(
            count_if(is_receipt).alias("receipts"),
            count_if(is_receipt & is_rejected()).alias("rejected"),
            total(COST_USD, where=is_receipt).alias("received_usd"),
            total(-col(COST_USD), where=~is_receipt).alias("returned_usd"),
            count("transit_days").alias("timed"),
        )
    )
    # With one row per supplier and transit time, partitions are small enough for a plain window.
    supplier_window = Window.partitionBy("supplier")
    rank_cols = {
        "last_rank": F.sum("timed").over(supplier_window.orderBy("transit_days")),
        "group_size": F.sum("timed").over(supplier_window),
    }
    metrics = (
        transit_histogram.withColumns(rank_cols)
        .groupBy("supplier")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.sum("rejected").alias("rejected"),
            safe_divide(F.sum("rejected"), F.sum("receipts")).alias("reject_rate"),
            F.sum("received_usd").alias("received_usd"),
            F.sum("returned_usd").alias("returned_usd"),
            percentile("transit_days", 50).alias("median_transit_days"),
        )
    )
    suppliers = deduplicate_sites(sites).toDF("supplier", "site_name", "country")
    return lookup(metrics, suppliers, ["supplier"]).select(
        *suppliers.columns, *metrics.columns[1:]
    )
