"""Reconciliations: feed vs. ledger, ledger vs. accounting, and period-close vs. current totals."""

from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, trunc, when

from plantledger.audits.upsert import with_ledger_state
from plantledger.functions.columns import total
from plantledger.functions.decimals import subtract_amounts
from plantledger.functions.parsing import read_date
from plantledger.functions.text import cleaned
from plantledger.operators.intervals import IntervalLookup
from plantledger.operators.joins import lookup
from plantledger.rules.codes import event_month
from plantledger.rules.costing import with_local_cost
from plantledger.rules.fields import effective_plant
from plantledger.rules.messages import filter_accepted, current_transactions
from plantledger.sources.schemas import COST_USD, EVENT_DATE, LOAD_TIME


def _combine_summaries(keys: list[str], *summaries: DataFrame) -> DataFrame:
    """Combine summaries on their shared keys, filling metrics with 0 where a key is missing."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    metrics = [total(name).alias(name) for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*metrics)


def reconcile_feed_with_ledger(
    messages: DataFrame, ledger: DataFrame, rates: IntervalLookup
) -> DataFrame:
    """Compare feed and ledger totals per plant and day, counting missing and outdated rows."""
    day = col(EVENT_DATE).alias("day")
    plant = effective_plant().alias("plant")
    accepted_counts = (
        filter_accepted(messages)
        .groupBy(plant, day)
        .agg(count("*").alias("accepted_rows"))
    )

    current_txns = with_ledger_state(
        with_local_cost(current_transactions(messages)), ledger
    )
    source_totals = (
        rates.attach(current_txns, ["currency"], EVENT_DATE, {"rate": "rate"})
        .groupBy(plant, day)
        .agg(
            count("*").alias("source_rows"),
            F.sum("qty").alias("source_qty"),
            count_if(~col("is_stored")).alias("missing_rows"),
            count_if("is_newer").alias("outdated_rows"),
            count_if(isnull("rate")).alias("no_rate_rows"),
        )
    )
    ledger_totals = ledger.groupBy("plant", day).agg(
        count("*").alias("ledger_rows"), F.sum("txn_qty").alias("ledger_qty")
    )
    return _combine_summaries(
        ["plant", "day"], accepted_counts, source_totals, ledger_totals
    ).withColumn("qty_gap", col("source_qty") - col("ledger_qty"))


def reconcile_ledger_with_postings(ledger: DataFrame) -> DataFrame:
    """Summarize row counts and cost by plant, month and accounting document match status."""
    document_key = ["document", "s4_material_doc_year"]
    entries = ledger.withColumn("document", cleaned("s4_material_doc_number"))
    shared_documents = (
        entries.dropna(subset=["document"])
        .groupBy(*document_key)
        .agg((F.min("id") != F.max("id")).alias("is_shared"))
        .filter("is_shared")
    )
    same_month = trunc(read_date("s4_posting_date"), "month") == trunc(
        EVENT_DATE, "month"
    )
    outcome = (
        when(isnull("document"), "unposted")
        .when(col("is_shared"), "shared_document")
        .when(cleaned("s4_plant") != cleaned("hiermstr_oploc"), "wrong_plant")
        .when(same_month, "matched")
        .when(~same_month, "other_period")
        .otherwise("undated")
    )
    return (
        lookup(entries, shared_documents, document_key, nulls_match=True)
        .groupBy("plant", event_month(), outcome.alias("outcome"))
        .agg(count("*").alias("txn_rows"), total(COST_USD).alias("cost_usd"))
    )


def reconcile_closed_periods(messages: DataFrame, closed_on: date) -> DataFrame:
    """Compare totals for periods before ``closed_on`` as of 00:00 UTC that day and as of now."""

    def summarize_periods(snapshot: DataFrame, prefix: str) -> DataFrame:
        return (
            with_local_cost(
                current_transactions(snapshot).filter(col(EVENT_DATE) < closed_on)
            )
            .groupBy(effective_plant().alias("plant"), event_month(), "currency")
            .agg(
                count("*").alias(f"{prefix}_rows"),
                F.sum("qty").alias(f"{prefix}_qty"),
                F.sum("cost").alias(f"{prefix}_cost"),
            )
        )

    messages_at_close = messages.filter(
        col(LOAD_TIME) < datetime.combine(closed_on, time(), UTC)
    )
    summaries = summarize_periods(messages_at_close, "close"), summarize_periods(
        messages, "now"
    )
    return _combine_summaries(["plant", "month", "currency"], *summaries).withColumn(
        "cost_change", subtract_amounts("now_cost", "close_cost")
    )
