"""Audit query entry points, each taking (spark, source)."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from plantledger.audits import (
    feed,
    ledger,
    master_data,
    rebuild,
    reconciliation,
    upsert,
)
from plantledger.plans.config import RunConfig
from plantledger.plans.staging import MASTER_STAGES, build_stage_rows
from plantledger.rules.costing import build_rate_lookup_from_quotes
from plantledger.rules.standards import BUDGET_CUTOVER
from plantledger.sources.scratch import new_folder
from plantledger.sources.tables import Source, open_sources, read_ledger, read_messages


def txn_admission_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count received messages by outcome: rejected, dropped as a duplicate, or retained."""
    return feed.summarize_ingestion_funnel(read_messages(spark, source))


def source_value_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine unparseable numbers and dates, and count them by column."""
    sources = open_sources(spark, source)
    target = target or new_folder(spark, "validation")
    return feed.quarantine_unparseable_values(
        sources["txn_messages"], sources["fx_rates"], target
    )


def message_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every string column of the raw feed."""
    return feed.profile_text_columns(read_messages(spark, source))


def message_load_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute message load latency per plant and day."""
    return feed.compute_load_latency(read_messages(spark, source))


def budget_cutover_audit(
    spark: SparkSession, source: Source, cutover: date = BUDGET_CUTOVER
) -> DataFrame:
    """Check whether each plant switched its work budget unit on the cutover date."""
    return feed.check_budget_units(read_messages(spark, source), cutover)


def correction_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity and price change history that the upsert overwrites."""
    return feed.get_correction_history(read_messages(spark, source))


def merge_change_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Preview which transactions the next load would insert, update or skip."""
    return upsert.change_plan(read_messages(spark, source), read_ledger(spark, source))


def merge_cost_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the USD cost impact of the next load per plant and month."""
    sources = open_sources(spark, source)
    rates = build_rate_lookup_from_quotes(sources["fx_rates"])
    return upsert.compute_cost_impact(
        sources["txn_messages"], sources["txn_ledger"], rates
    )


def merge_key_guard(spark: SparkSession, source: Source) -> DataFrame:
    """Find ids with multiple events, which can break a merge unless deduplicated first."""
    return upsert.find_merge_conflicts(
        read_messages(spark, source), read_ledger(spark, source)
    )


def ledger_withdrawn_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find ledger rows whose transaction was later cancelled or failed."""
    return upsert.find_withdrawn_rows(
        read_messages(spark, source), read_ledger(spark, source)
    )


def ledger_integrity_checks(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run the ledger integrity checks and publish the exceptions."""
    target = target or new_folder(spark, "checks")
    return ledger.run_integrity_checks(read_ledger(spark, source), target)


def suspected_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicate transactions booked within minutes of each other."""
    return ledger.find_duplicate_bookings(read_ledger(spark, source))


def audit_monetary_unit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Draw a deterministic audit sample weighted by transaction value."""
    return ledger.sample_monetary_units(read_ledger(spark, source))


def unit_cost_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find transactions whose unit cost is far from the median for their plant and part."""
    return ledger.find_cost_outliers(read_ledger(spark, source))


def source_ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the messages with the ledger per plant and day."""
    sources = open_sources(spark, source)
    rates = build_rate_lookup_from_quotes(sources["fx_rates"])
    return reconciliation.reconcile_feed_with_ledger(
        sources["txn_messages"], sources["txn_ledger"], rates
    )


def accounting_posting_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile plant transactions with their accounting postings."""
    return reconciliation.reconcile_ledger_with_postings(read_ledger(spark, source))


def period_close_restatement(
    spark: SparkSession, source: Source, closed_on: date = date(2025, 8, 1)
) -> DataFrame:
    """Report how late-arriving messages and corrections have changed closed-period totals."""
    return reconciliation.reconcile_closed_periods(
        read_messages(spark, source), closed_on
    )


def lookup_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count messages with missing or ambiguous master data matches, per lookup and plant."""
    sources = open_sources(spark, source)
    staged = {
        name: build_stage_rows(sources, name)
        for name in MASTER_STAGES
        if name != "fx_rates"
    }
    return master_data.count_lookup_matches(sources["txn_messages"], staged)


def fx_rate_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count prices with a missing or stale exchange rate, per currency and month."""
    sources = open_sources(spark, source)
    return master_data.check_fx_rate_coverage(
        sources["txn_messages"], build_rate_lookup_from_quotes(sources["fx_rates"])
    )


def part_master_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the differences between the two latest part master snapshots."""
    return master_data.diff_part_snapshots(open_sources(spark, source)["part_master"])


def part_window_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find validity windows that make a point-in-time part lookup ambiguous or empty."""
    return master_data.find_validity_window_conflicts(
        open_sources(spark, source)["part_master"]
    )
