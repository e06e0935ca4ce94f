"""Prepare master data for a run: select current snapshots and normalize string columns.

Duplicate and conflicting rows are preserved. Each lookup applies its own deduplication.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from plantledger.functions.dates import OPEN_END_DATE
from plantledger.functions.parsing import read_decimal, read_universal_id
from plantledger.functions.text import cleaned, padded_department, trimmed
from plantledger.operators.intervals import next_interval_start
from plantledger.operators.ranking import latest_snapshot
from plantledger.sources.schemas import ANALYST_PART_FIELDS, PART_FIELDS

PART_SNAPSHOT_DATE = "df_row_created_date"
HIERARCHY_SNAPSHOT_DATE = "audit_create_date"

# Normalizers for columns that need more than trimming, shared by all three hierarchy tables.
_HIERARCHY_NORMALIZERS = {
    "universal_id": read_universal_id,
    "timekeeping_department": padded_department,
    "scrap_dept_cmms": padded_department,
    "crib_dept_cpars": padded_department,
    "department_cmms": padded_department,
}


def _normalize_strings(
    table: DataFrame, normalizers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Apply each string column's normalizer, defaulting to trimming."""
    string_columns = [name for name, data_type in table.dtypes if data_type == "string"]
    return table.withColumns(
        {name: normalizers.get(name, trimmed)(name) for name in string_columns}
    )


def part_snapshots(part_master: DataFrame) -> DataFrame:
    """Normalize all snapshots of the part master."""
    return _normalize_strings(part_master, dict.fromkeys(PART_FIELDS, cleaned))


def current_parts(part_master: DataFrame) -> DataFrame:
    """Return the latest part master snapshot, normalized."""
    latest_df = latest_snapshot(part_master, PART_SNAPSHOT_DATE).drop(
        PART_SNAPSHOT_DATE
    )
    return part_snapshots(latest_df)


def hierarchy_snapshots(table: DataFrame) -> DataFrame:
    """Normalize all snapshots of the plant, department or work center table."""
    return _normalize_strings(table, _HIERARCHY_NORMALIZERS)


def current_hierarchy(table: DataFrame) -> DataFrame:
    """Return the latest snapshot of a hierarchy table, normalized."""
    latest_df = latest_snapshot(table, HIERARCHY_SNAPSHOT_DATE).drop(
        HIERARCHY_SNAPSHOT_DATE
    )
    return hierarchy_snapshots(latest_df)


def analyst_assignments(cycle_analyst: DataFrame) -> DataFrame:
    """Return the normalized cycle count analyst assignments by plant and part."""
    return _normalize_strings(
        cycle_analyst, dict.fromkeys(ANALYST_PART_FIELDS, cleaned)
    )


def all_sites(site_a: DataFrame, site_b: DataFrame) -> DataFrame:
    """Union and normalize the two overlapping site tables."""
    return _normalize_strings(site_a.unionByName(site_b), {})


def rate_intervals(fx_rates: DataFrame) -> DataFrame:
    """Return each FX quote with its end date, the effective date of the currency's next quote.

    If several quotes share an effective date, all but the highest get an empty interval.
    """
    quotes = _normalize_strings(fx_rates, {"pc_us_ratio": read_decimal})
    end_date = coalesce(
        next_interval_start(["cd_currency"], "dt_effective", "pc_us_ratio"),
        lit(OPEN_END_DATE),
    )
    return quotes.select(
        "cd_currency", "dt_effective", end_date.alias("dt_effective_out"), "pc_us_ratio"
    )
