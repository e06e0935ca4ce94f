"""Entry points for the load, its steps and ledger maintenance, as functions of (spark, source).

Jobs write their output under ``target``, by default a new folder in the shared checkpoint folder.
Source tables are never modified.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from plantledger.plans import maintenance
from plantledger.plans.config import RunConfig
from plantledger.plans.staging import STAGES, stage_run
from plantledger.plans.summary import CostSummary
from plantledger.rules import enrichment
from plantledger.rules.costing import (
    build_rate_lookup_from_quotes,
    with_costs,
    with_rates,
)
from plantledger.rules.fields import (
    JOIN_KEYS,
    with_join_keys,
    with_normalized_codes,
    with_typed_values,
)
from plantledger.rules.master_data import (
    all_sites,
    analyst_assignments,
    current_hierarchy,
    current_parts,
)
from plantledger.rules.messages import event_deliveries
from plantledger.rules.standards import with_work_standards
from plantledger.sources.published import publish
from plantledger.sources.schemas import (
    ACTUAL_PRICE,
    BUDGET_STANDARD,
    COST_USD,
    CURRENT_STANDARD,
    DATE_FIELDS,
    DELIVERY_KEY,
    DEPARTMENT_COLUMNS,
    INTEGER_FIELDS,
    LOCAL_COST,
    PART_FIELDS,
    PLANT_COLUMNS,
    PRICES,
    REF_PART_FIELDS,
    SITE_COLUMNS,
    VERSION_TIME,
    WRITE_TIME,
)
from plantledger.sources.scratch import new_folder
from plantledger.sources.staging_area import StagingArea
from plantledger.sources.tables import (
    Source,
    Sources,
    open_sources,
    read_ledger,
    read_messages,
)

RUN_TIME = datetime(2025, 10, 2, 2, tzinfo=UTC)
SAME_DAY_RUNS = (RUN_TIME, RUN_TIME + timedelta(hours=3), RUN_TIME + timedelta(hours=4))
MONTHLY_RUNS = (
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 8, 1, tzinfo=UTC),
    datetime(2025, 9, 1, tzinfo=UTC),
    datetime(2025, 10, 2, tzinfo=UTC),
)


def ledger_clustered_publish(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the ledger clustered by plant and part, and return the copy's control totals."""
    return maintenance.recluster(
        read_ledger(spark, source), target or new_folder(spark, "publish")
    )


def ledger_duplicate_repair(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the ledger deduplicated by id, and report the count and cost of archived rows."""
    target = target or new_folder(spark, "repair")
    return maintenance.repair_duplicates(read_ledger(spark, source), target)


def ledger_fx_restatement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the ledger repriced with the current rate table, and return the changed rows."""
    sources = open_sources(spark, source)
    rates = build_rate_lookup_from_quotes(sources["fx_rates"])
    target = target or new_folder(spark, "restatement")
    return maintenance.restate_rates(sources["txn_ledger"], rates, target, run_time)


def ledger_hierarchy_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the ledger with the current plant attributes, and report the reassigned cost."""
    sources = open_sources(spark, source)
    plants = current_hierarchy(sources["plant_master"])
    target = target or new_folder(spark, "refresh")
    return maintenance.refresh_hierarchy(
        sources["txn_ledger"], plants, target, run_time
    )


def stage_run_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_times: Sequence[datetime] = SAME_DAY_RUNS,
) -> DataFrame:
    """Stage several runs sequentially, then list the unexpired tables with their row counts."""
    sources = open_sources(spark, source)
    staging_area = StagingArea(spark, f"{target or new_folder(spark, 'runs')}/staging")
    for run_time in run_times:
        stage_run(sources, staging_area, RunConfig(run_time))
    table_summaries = [
        staging_area.read(table.stage, table.run_suffix).select(
            lit(table.stage).alias("stage"),
            lit(table.run_suffix).alias("run_suffix"),
            lit(table.expires_at).alias("expires_at"),
            count("*").alias("row_count"),
        )
        for table in staging_area.tables()
    ]
    return reduce(DataFrame.union, table_summaries)


def staging_expiry_sweep(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage three runs (one partial) beside a non-staging table, then purge them as they expire."""
    sources = open_sources(spark, source)
    folder = new_folder(spark, "sweep")
    staging_area = StagingArea(spark, folder)
    for hours, stages in (
        (0, STAGES),
        (1, ["part_master", "fx_rates", "sites"]),
        (3, STAGES),
    ):
        stage_run(
            sources, staging_area, RunConfig(run_time + timedelta(hours=hours)), stages
        )
    publish(sources["iso_country"], f"{folder}/iso_country")
    delays = (timedelta(hours=3, minutes=59), timedelta(hours=5), timedelta(hours=7))
    return reduce(
        DataFrame.union, [staging_area.sweep(run_time + delay) for delay in delays]
    )


def _stage_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    staging_area = StagingArea(spark, new_folder(spark, "staging"))
    return stage_run(
        open_sources(spark, source), staging_area, RunConfig(RUN_TIME), [name]
    )[name]


def stage_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the latest load of each accepted message, and return its join keys."""
    return _stage_table(spark, source, "transactions").select(*DELIVERY_KEY, *JOIN_KEYS)


def stage_part_master(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the latest part master snapshot."""
    return _stage_table(spark, source, "part_master")


def stage_fx_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the exchange rate quotes as validity intervals."""
    return _stage_table(spark, source, "fx_rates")


def stage_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the union of the two site lists."""
    return _stage_table(spark, source, "sites")


def stage_cycle_analysts(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the cycle count analyst assignments by plant and part."""
    return _stage_table(spark, source, "cycle_analysts")


def stage_plant_master(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the latest plant master snapshot."""
    return _stage_table(spark, source, "plant_master")


def stage_plant_depts(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the latest department snapshot."""
    return _stage_table(spark, source, "plant_depts")


def stage_workcenters(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the latest work center snapshot."""
    return _stage_table(spark, source, "workcenters")


def _read_keyed_messages(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, Sources]:
    sources = open_sources(spark, source)
    return with_join_keys(sources["txn_messages"]), sources


def txn_latest_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return one message per business event, with the number of deliveries it supersedes."""
    return event_deliveries(read_messages(spark, source))


def txn_clean_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's normalized site, department, work center and part codes."""
    messages, _ = _read_keyed_messages(spark, source)
    location_columns = [
        "plant",
        "gsdb_shipped_from_code",
        "cmms_dept_code",
        "work_center_num",
    ]
    part_columns = [*PART_FIELDS, "part_num", *REF_PART_FIELDS]
    return with_normalized_codes(messages).select(
        *DELIVERY_KEY, *location_columns, *part_columns
    )


def txn_typed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's quantities, prices, dates and timestamp as typed values."""
    price_columns = [price.amount for price in PRICES]
    return with_typed_values(read_messages(spark, source)).select(
        *DELIVERY_KEY,
        *INTEGER_FIELDS,
        *price_columns,
        *DATE_FIELDS,
        "txn_timestamp_cdate",
    )


def txn_part_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the part description in effect on each message's date."""
    messages, sources = _read_keyed_messages(spark, source)
    part_lookup = enrichment.build_part_lookup(current_parts(sources["part_master"]))
    return enrichment.with_part_description(messages, part_lookup).select(
        *DELIVERY_KEY, "as_of_date", "effective_in_date", "part_desc"
    )


def txn_cycle_analyst(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each message's cycle count analyst and plant-specific work standard."""
    messages, sources = _read_keyed_messages(spark, source)
    enriched = enrichment.with_cycle_analyst(
        messages, analyst_assignments(sources["cycle_analyst"])
    )
    return enriched.select(*DELIVERY_KEY, "cycle_check_analyst", "analyst_std")


def txn_work_standards(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's current and budgeted work standard in hours."""
    messages, sources = _read_keyed_messages(spark, source)
    enriched = enrichment.with_cycle_analyst(
        messages, analyst_assignments(sources["cycle_analyst"])
    )
    return with_work_standards(with_typed_values(enriched)).select(
        *DELIVERY_KEY, CURRENT_STANDARD, BUDGET_STANDARD
    )


def txn_usd_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's five prices in USD and its extended actual cost."""
    sources = open_sources(spark, source)
    typed = with_typed_values(sources["txn_messages"])
    rates = build_rate_lookup_from_quotes(sources["fx_rates"])
    price_columns = [price.usd for price in PRICES]
    return with_costs(with_rates(typed, rates)).select(
        *DELIVERY_KEY, *price_columns, "txn_qty", LOCAL_COST, COST_USD
    )


def txn_site_country(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the name and country of each message's plant."""
    messages, sources = _read_keyed_messages(spark, source)
    sites = all_sites(sources["site_a"], sources["site_b"])
    enriched = enrichment.with_site(messages, sites, sources["iso_country"])
    return enriched.select(*DELIVERY_KEY, *SITE_COLUMNS)


def txn_plant_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the current hierarchy attributes of each message's plant."""
    messages, sources = _read_keyed_messages(spark, source)
    enriched = enrichment.with_plant(
        messages, current_hierarchy(sources["plant_master"])
    )
    return enriched.select(*DELIVERY_KEY, *PLANT_COLUMNS.values())


def txn_department_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each message's department and work center attributes."""
    messages, sources = _read_keyed_messages(spark, source)
    enriched = enrichment.with_department(
        messages,
        current_hierarchy(sources["plant_dept"]),
        current_hierarchy(sources["workcenter"]),
    )
    return enriched.select(*DELIVERY_KEY, *DEPARTMENT_COLUMNS.values())
