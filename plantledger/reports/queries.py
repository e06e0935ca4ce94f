"""Report entry points, each callable as ``(spark, source)``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantledger.reports import (
    cost,
    currency,
    firms,
    inventory,
    lineage,
    production,
    sketches,
    supply,
    variance,
)
from plantledger.rules.master_data import all_sites
from plantledger.sources.scratch import new_folder
from plantledger.sources.tables import Source, open_sources, read_ledger, read_messages


def kpi_cost_per_unit(spark: SparkSession, source: Source) -> DataFrame:
    """Report extended cost and cost per unit in USD by plant, part and month."""
    return cost.cost_per_unit(read_ledger(spark, source))


def cost_rollup_by_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up USD cost with subtotals by region, division, plant and department."""
    return cost.hierarchy_rollup(read_ledger(spark, source))


def plant_cost_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly cost per plant with its change, trailing quarter and year to date."""
    return cost.monthly_trend(read_ledger(spark, source))


def cost_by_historical_department(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute message cost to the area and coach responsible at that point in time."""
    sources = open_sources(spark, source)
    return cost.by_historical_department(sources["txn_messages"], sources["plant_dept"])


def price_volume_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Split each plant's monthly change in production cost into price, volume and mix."""
    return variance.price_volume_mix(read_ledger(spark, source))


def plant_cost_benchmark(spark: SparkSession, source: Source) -> DataFrame:
    """Benchmark each plant's production cost against other plants making the same parts."""
    return variance.against_other_plants(read_ledger(spark, source))


def cost_variance_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Identify monthly variance drivers by plant, department, supplier, currency and shift."""
    return variance.variance_bridge(read_ledger(spark, source))


def currency_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Report exposure by currency and price type."""
    return currency.exposure(read_ledger(spark, source))


def constant_currency_cost(
    spark: SparkSession, source: Source, budget_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Restate plant cost at ``budget_date`` exchange rates to isolate the FX effect."""
    sources = open_sources(spark, source)
    return currency.at_constant_rates(
        sources["txn_ledger"], sources["fx_rates"], budget_date
    )


def kpi_work_standard_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare current and budgeted work hours by plant, department and month."""
    return production.work_standard_variance(read_ledger(spark, source))


def workcenter_shift_output(spark: SparkSession, source: Source) -> DataFrame:
    """Report output, scrap rate and earned hours per work center and shift."""
    return production.shift_output(read_ledger(spark, source))


def kpi_scrap_and_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """Report scrap and stock adjustments per plant and month, by rule code."""
    return production.scrap_and_adjustments(read_ledger(spark, source))


def scrap_top_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's top ten scrap causes by cost."""
    return production.top_scrap_causes(read_ledger(spark, source))


def stock_movement_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily stock movement and running balance per plant and part."""
    return inventory.daily_balance(read_ledger(spark, source))


def fifo_stock_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Value on-hand stock per plant and part using FIFO."""
    return inventory.fifo_valuation(read_ledger(spark, source))


def inventory_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Build each plant's monthly inventory rollforward, from opening to closing value in USD."""
    return inventory.rollforward(read_ledger(spark, source))


def stock_aging(
    spark: SparkSession, source: Source, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Report each plant's stock quantity and value by age, as a basis for write-downs."""
    return inventory.aging(read_ledger(spark, source), as_of)


def unit_cost_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return effective-dated unit costs per plant and part."""
    return inventory.cost_history(read_ledger(spark, source))


def part_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each plant's parts as A, B or C by their share of value."""
    return inventory.abc_classes(read_ledger(spark, source))


def cycle_count_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often cycle counts match book inventory."""
    return inventory.count_accuracy(read_ledger(spark, source))


def slow_moving_parts(
    spark: SparkSession, source: Source, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Find parts still valid at a plant that have been idle there for 90+ days or never moved."""
    sources = open_sources(spark, source)
    return inventory.slow_movers(sources["txn_ledger"], sources["part_master"], as_of)


def purchase_price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Report the variance between purchase order cost and actual cost of receipts."""
    return supply.order_price_variance(read_ledger(spark, source))


def interplant_transfer_values(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the transfer value and customs value of interplant shipments."""
    return supply.transfer_values(read_ledger(spark, source))


def shipment_receipt_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Classify interplant shipments as matched, short, over or in transit."""
    return supply.match_shipments(read_ledger(spark, source))


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report receipts, rejects, returns and transit time per supplier."""
    sources = open_sources(spark, source)
    return supply.scorecard(
        sources["txn_ledger"], all_sites(sources["site_a"], sources["site_b"])
    )


def supplier_firm_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve firms listed under multiple codes and spellings, and report purchases per firm."""
    sources = open_sources(spark, source)
    sites = sources["site_a"].unionByName(sources["site_b"])
    return firms.purchases_by_firm(sites, sources["txn_ledger"])


def lift_tag_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Trace every container back through its splits."""
    return lineage.tag_origins(read_ledger(spark, source))


def rejected_lot_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Find containers to put on hold because they descend from a rejected receipt."""
    return lineage.rejected_lots(read_ledger(spark, source))


def part_substitution_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group substitute parts and report each group's cost."""
    return lineage.substitution_groups(read_ledger(spark, source))


def approx_active_parts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate the distinct count of active parts using mergeable HyperLogLog sketches."""
    target = target or new_folder(spark, "sketches")
    return sketches.active_parts(read_ledger(spark, source), target)


def approx_cost_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute transaction value per plant and rule."""
    return sketches.cost_quantiles(read_ledger(spark, source))


def approx_busiest_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent parts (heavy hitters) in the message feed."""
    return sketches.busiest_parts(read_messages(spark, source))
