"""Upsert audits: dry runs, merge conflicts and stale rows left because upserts never delete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from plantledger.functions.columns import total
from plantledger.functions.text import trimmed
from plantledger.operators.intervals import IntervalLookup
from plantledger.operators.joins import lookup
from plantledger.operators.merge import IS_INSERT, matched_rows, plan_upsert
from plantledger.rules.codes import event_month
from plantledger.rules.costing import with_actual_cost
from plantledger.rules.fields import effective_plant
from plantledger.rules.messages import (
    filter_accepted,
    current_transactions,
    is_accepted,
    latest_events,
    latest_versions,
)
from plantledger.sources.schemas import COST_USD, VERSION_TIME
from plantledger.sources.scratch import materialize


def with_ledger_state(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``is_stored`` (id is in the ledger) and ``is_newer`` (newer than that id's oldest row)."""
    oldest_versions = ledger.groupBy("id").agg(
        struct(F.min(VERSION_TIME).alias("at")).alias("_oldest")
    )
    is_newer = coalesce(col(VERSION_TIME) > col("_oldest.at"), lit(False))
    return (
        lookup(messages, oldest_versions, ["id"])
        .withColumns({"is_stored": isnotnull("_oldest"), "is_newer": is_newer})
        .drop("_oldest")
    )


def change_plan(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Dry-run the upsert, classifying each incoming transaction as an insert, update or skip."""
    incoming = current_transactions(messages).select(
        "id", col(VERSION_TIME).alias("source_ts")
    )
    stored = ledger.selectExpr(
        "id", f"{VERSION_TIME} AS stored_ts", "true AS is_stored"
    )
    source_ts = col("source_ts")
    ledger_ts = col("ledger_ts")
    action = (
        when(col("ledger_rows") == 0, "insert")
        .when(col("rows_to_update") > 0, "update")
        .when(source_ts == ledger_ts, "skip_equal")
        .when(source_ts < ledger_ts, "skip_older")
        .otherwise("skip_undated")
    )
    return (
        lookup(stored, incoming, ["id"], "inner", nulls_match=True)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("id", "source_ts")
        .agg(
            count("is_stored").alias("ledger_rows"),
            F.max("stored_ts").alias("ledger_ts"),
            count_if(col("stored_ts") < source_ts).alias("rows_to_update"),
        )
        .withColumn("action", action)
    )


def compute_cost_impact(
    messages: DataFrame, ledger: DataFrame, rates: IntervalLookup
) -> DataFrame:
    """Dry-run the upsert and compute its USD impact per plant and month, including closed months.

    Updates can move cost: ``replaced`` and ``replacing`` rows count toward their own plant and month.
    """
    incoming = current_transactions(messages).withColumn("plant", effective_plant())
    booking = struct("plant", event_month(), col(COST_USD).alias("usd"))
    stored = ledger.select(
        "id", col(VERSION_TIME).alias("stored_time"), booking.alias("old")
    )
    incoming = materialize(
        with_actual_cost(incoming, rates).select(
            "id", VERSION_TIME, booking.alias("new")
        )
    )
    is_newer = col(VERSION_TIME) > col("stored_time")
    changes = plan_upsert(
        matched_rows(stored, incoming, "id"), incoming, "id", is_newer
    )
    effects = changes.selectExpr(
        f"stack(2, if({IS_INSERT}, 'inserted', 'replacing'), new, 'replaced', old) AS (effect, row)"
    )
    effect, usd = col("effect"), col("row.usd")
    metrics = []
    for name in ("inserted", "replaced", "replacing"):
        metrics.append(count_if(effect == name).alias(f"{name}_rows"))
        metrics.append(total(usd, where=effect == name).alias(f"{name}_usd"))
    net_usd = total(when(effect == "replaced", -usd).otherwise(usd)).alias("net_usd")
    return (
        effects.dropna(subset=["row"])
        .groupBy("row.plant", "row.month")
        .agg(*metrics, net_usd)
    )


def find_merge_conflicts(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find ids with multiple events and classify their effect on a merge without deduplication."""
    outcome = (
        when(~bool_or("is_stored"), "double_insert")
        .when(count_if("is_newer") >= 2, "conflict")
        .otherwise("harmless")
    )
    return (
        with_ledger_state(latest_events(filter_accepted(messages)), ledger)
        .groupBy("id")
        .agg(
            count("*").alias("events"),
            F.min(VERSION_TIME).alias("first_ts"),
            F.max(VERSION_TIME).alias("last_ts"),
            outcome.alias("outcome"),
        )
        .filter("events >= 2")
    )


def find_withdrawn_rows(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find ledger rows whose latest message is newer than the stored version and not accepted."""
    withdrawals = (
        latest_versions(messages)
        .filter(~is_accepted())
        .select(
            "id",
            col(VERSION_TIME).alias("withdrawn_at"),
            trimmed("status").alias("message_status"),
        )
    )
    stored = ledger.select(
        "id", "plant", "txn_qty", COST_USD, col(VERSION_TIME).alias("ledger_ts")
    )
    is_newer = col("withdrawn_at") > col("ledger_ts")
    return lookup(stored, withdrawals, ["id"], "inner", where=is_newer)
