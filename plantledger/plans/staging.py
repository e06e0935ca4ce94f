"""The eight staging tables, which give each run a stable snapshot of its changing sources."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from plantledger.operators.layout import (
    cluster_by_range,
    cluster_by_reference,
    pack_columns,
    unpack_columns,
)
from plantledger.operators.positions import (
    FILE,
    ROW,
    semi_join_positions,
    compute_table_stats,
    with_position,
)
from plantledger.plans.config import RunConfig
from plantledger.rules import master_data
from plantledger.rules.fields import PLANT_KEY, with_join_keys
from plantledger.rules.messages import (
    EVENT_COLUMNS,
    filter_accepted,
    is_accepted,
    latest_loads,
)
from plantledger.session import run_concurrently
from plantledger.sources.schemas import DELIVERY_KEY, PART_FIELDS
from plantledger.sources.staging_area import StagingArea
from plantledger.sources.tables import Sources

_TRANSACTION_ORDER = (
    PLANT_KEY,
    "part_prefix_num_clean",
    "part_base_num_clean",
    "part_control_num_clean",
)


@dataclass(frozen=True)
class Stage:
    """Definition of a staging table: its build function, source tables and clustering keys."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    cluster_by: tuple[str, ...]
    distinct: bool = False

    def rows(self, sources: Sources) -> DataFrame:
        df = self.build(*(sources[table] for table in self.inputs))
        return df.distinct() if self.distinct else df


def _keyed_transactions(messages: DataFrame) -> DataFrame:
    """Return the latest load of each accepted message with its join keys, packed for shuffling."""
    keyed = with_join_keys(filter_accepted(messages))
    return latest_loads(
        pack_columns(keyed, {*DELIVERY_KEY, *EVENT_COLUMNS, *_TRANSACTION_ORDER})
    )


STAGES = {
    "transactions": Stage(_keyed_transactions, ("txn_messages",), _TRANSACTION_ORDER),
    "part_master": Stage(
        master_data.current_parts, ("part_master",), PART_FIELDS, distinct=True
    ),
    "fx_rates": Stage(master_data.rate_intervals, ("fx_rates",), ("cd_currency",)),
    "sites": Stage(
        master_data.all_sites, ("site_a", "site_b"), ("cd_supplr_site",), distinct=True
    ),
    "cycle_analysts": Stage(
        master_data.analyst_assignments,
        ("cycle_analyst",),
        ("cd_plant", "no_part_prefix", "no_part_base", "no_part_control"),
        distinct=True,
    ),
    "plant_master": Stage(master_data.current_hierarchy, ("plant_master",), ("gsdb",)),
    "plant_depts": Stage(
        master_data.current_hierarchy, ("plant_dept",), ("gsdb", "scrap_dept_cmms")
    ),
    "workcenters": Stage(
        master_data.current_hierarchy,
        ("workcenter",),
        ("gsdb", "work_center_cmms", "department_cmms"),
    ),
}

MASTER_STAGES = tuple(name for name in STAGES if name != "transactions")


def build_stage_rows(sources: Sources, name: str) -> DataFrame:
    """Build the DataFrame for a staging table without writing it."""
    return unpack_columns(STAGES[name].rows(sources))


def _clustered_transactions(source_messages: DataFrame) -> DataFrame:
    """Deduplicate on key columns, then cluster, so full rows are read and shuffled only once."""
    messages = with_position(source_messages)
    stats = compute_table_stats(source_messages, counted=is_accepted())
    latest = semi_join_positions(
        messages, latest_loads(filter_accepted(messages)), stats
    ).drop(FILE)
    packed = pack_columns(with_join_keys(latest), {*_TRANSACTION_ORDER, ROW})
    reference = with_join_keys(filter_accepted(messages))
    return cluster_by_reference(packed, reference, _TRANSACTION_ORDER, ROW, stats.rows)


def _clustered_rows(sources: Sources, name: str) -> DataFrame:
    if name == "transactions" and sources.path_of("txn_messages"):
        return _clustered_transactions(sources["txn_messages"])
    return cluster_by_range(STAGES[name].rows(sources), STAGES[name].cluster_by)


def stage_tables(
    sources: Sources, staging_area: StagingArea, config: RunConfig, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Write the given staging tables concurrently and return them by name.

    Tables completed by an earlier attempt of the same run are reused.
    """

    def get_or_create_table(name: str) -> DataFrame:
        if not staging_area.has(name, config.suffix):
            df = unpack_columns(_clustered_rows(sources, name))
            staging_area.write(df, name, config.suffix, config.staging_expires_at)
        return staging_area.read(name, config.suffix)

    return run_concurrently(
        sources.spark, {name: partial(get_or_create_table, name) for name in names}
    )


def stage_run(
    sources: Sources,
    staging_area: StagingArea,
    config: RunConfig,
    names: Iterable[str] = tuple(STAGES),
) -> dict[str, DataFrame]:
    """Remove expired tables, then call ``stage_tables``, by default for all eight tables."""
    staging_area.remove_expired(config.run_time)
    return stage_tables(sources, staging_area, config, names)
