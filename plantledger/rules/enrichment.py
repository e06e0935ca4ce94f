"""Enrich messages with master data. The messages must already have their join keys.

Master data may contain several rows per key. Each table is deduplicated deterministically before
the join, so lookups never drop or duplicate messages.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from plantledger.functions.dates import utc_date
from plantledger.functions.parsing import read_date
from plantledger.operators.intervals import (
    VALID_FROM,
    VALID_TO,
    IntervalLookup,
    resolve_overlaps,
)
from plantledger.operators.joins import lookup
from plantledger.operators.ranking import max_row_per_key
from plantledger.rules.codes import CYCLE_COUNT, rule_is
from plantledger.rules.fields import (
    DEPARTMENT_KEY,
    PART_KEYS,
    PLANT_KEY,
    WORK_CENTER_KEY,
)
from plantledger.sources.schemas import (
    ANALYST_PART_FIELDS,
    DEPARTMENT_ATTRIBUTES,
    DEPARTMENT_COLUMNS,
    EVENT_DATE,
    PART_FIELDS,
    PLANT_ATTRIBUTES,
    PLANT_COLUMNS,
    SITE_ATTRIBUTES,
    VERSION_TIME,
)

# Fallback lookup date for messages with no date, chosen to match the open-ended validity window.
UNDATED_LOOKUP_DAY = date(2100, 1, 1)

# Some senders use this sentinel for a missing part field, so lookups treat it as equal to null.
_NULL_SENTINEL = "NULL"
_NULL_SAFE_PART_KEYS = tuple(
    f"coalesce({key}, '{_NULL_SENTINEL}')" for key in PART_KEYS
)

# Join keys for each master table, as a mapping from master column to message key.
ANALYST_JOIN_KEYS = {
    "cd_plant": PLANT_KEY,
    **dict(zip(ANALYST_PART_FIELDS, _NULL_SAFE_PART_KEYS, strict=True)),
}
SITE_JOIN_KEYS = {"cd_supplr_site": PLANT_KEY}
PLANT_JOIN_KEYS = {"gsdb": PLANT_KEY}
DEPARTMENT_JOIN_KEYS = {"gsdb": PLANT_KEY, "scrap_dept_cmms": DEPARTMENT_KEY}
WORKCENTER_JOIN_KEYS = {
    "gsdb": PLANT_KEY,
    "department_cmms": DEPARTMENT_KEY,
    "work_center_cmms": WORK_CENTER_KEY,
}

_WORKCENTER_OVERRIDES = ("universal_id", "zone_process_coach")


def part_windows(parts: DataFrame) -> DataFrame:
    """Return the part master's validity windows with null-safe keys. Site is not part of the key."""
    renames = {"effective_in_date": VALID_FROM, "effective_out_date": VALID_TO}
    return parts.fillna(_NULL_SENTINEL, PART_FIELDS).withColumnsRenamed(renames)


def build_part_lookup(parts: DataFrame) -> IntervalLookup:
    """Build an interval lookup with one description per part and date."""
    return IntervalLookup(
        resolve_overlaps(part_windows(parts), PART_FIELDS, "part_desc"), PART_FIELDS
    )


def with_part_columns(
    keyed_df: DataFrame, part_lookup: IntervalLookup, columns: dict[str, str]
) -> DataFrame:
    """Look up part columns as of ``as_of_date``, each message's best available date."""
    as_of_date = coalesce(
        EVENT_DATE,
        read_date("txn_timestamp_cdate"),
        utc_date(VERSION_TIME),
        lit(UNDATED_LOOKUP_DAY),
    )
    dated_df = keyed_df.withColumn("as_of_date", as_of_date)
    return part_lookup.attach(dated_df, _NULL_SAFE_PART_KEYS, "as_of_date", columns)


def with_part_description(
    keyed_df: DataFrame, part_lookup: IntervalLookup
) -> DataFrame:
    """Add ``part_desc`` and its window's ``effective_in_date``. Call before parsing date strings."""
    columns = {"effective_in_date": "started", "part_desc": "part_desc"}
    return with_part_columns(keyed_df, part_lookup, columns)


def fill_null_analyst_keys(analysts: DataFrame) -> DataFrame:
    return analysts.fillna(_NULL_SENTINEL, ANALYST_PART_FIELDS)


def with_cycle_analyst(keyed_df: DataFrame, analysts: DataFrame) -> DataFrame:
    """Add ``cycle_check_analyst`` (cycle counts only) and the plant-specific ``analyst_std``."""
    renames = {
        "cd_cycle_chk_anal": "cycle_check_analyst",
        "qt_unt_bws_cur": "analyst_std",
    }
    deduped_df = max_row_per_key(
        fill_null_analyst_keys(analysts), ANALYST_JOIN_KEYS, renames
    )
    return lookup(
        keyed_df, deduped_df.withColumnsRenamed(renames), ANALYST_JOIN_KEYS
    ).withColumn(
        "cycle_check_analyst", when(rule_is(CYCLE_COUNT), col("cycle_check_analyst"))
    )


def deduplicate_sites(sites: DataFrame) -> DataFrame:
    return max_row_per_key(sites, SITE_JOIN_KEYS, SITE_ATTRIBUTES)


def with_site(keyed_df: DataFrame, sites: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the plant's site name and its ISO alpha-2 and alpha-3 country codes."""
    sites_with_country = lookup(
        deduplicate_sites(sites),
        countries,
        {"iso_cntry_alpha_two_cd": "cd_sp_country_code"},
    ).withColumn("iso3_country_std", col("iso_cntry_alpha_three_cd"))
    return lookup(keyed_df, sites_with_country, SITE_JOIN_KEYS)


def deduplicate_plants(plants: DataFrame) -> DataFrame:
    return max_row_per_key(plants, PLANT_JOIN_KEYS, PLANT_ATTRIBUTES)


def with_plant(keyed_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Add the plant's attributes as ``hiermstr_`` columns."""
    return lookup(
        keyed_df,
        deduplicate_plants(plants).withColumnsRenamed(PLANT_COLUMNS),
        PLANT_JOIN_KEYS,
    )


def with_department(
    keyed_df: DataFrame, departments: DataFrame, workcenters: DataFrame
) -> DataFrame:
    """Add the department's ``hierplt_`` columns; the work center's id and coach take precedence."""
    workcenter_overrides = max_row_per_key(
        workcenters, WORKCENTER_JOIN_KEYS, _WORKCENTER_OVERRIDES
    ).select(*WORKCENTER_JOIN_KEYS, struct(*_WORKCENTER_OVERRIDES).alias("_center"))
    deduped_departments = max_row_per_key(
        departments, DEPARTMENT_JOIN_KEYS, DEPARTMENT_ATTRIBUTES
    ).selectExpr(
        *DEPARTMENT_JOIN_KEYS,
        *(f"{name} AS {column}" for name, column in DEPARTMENT_COLUMNS.items()),
    )
    override_columns = {
        DEPARTMENT_COLUMNS[name]: coalesce(f"_center.{name}", DEPARTMENT_COLUMNS[name])
        for name in _WORKCENTER_OVERRIDES
    }
    joined_df = lookup(
        lookup(keyed_df, workcenter_overrides, WORKCENTER_JOIN_KEYS),
        deduped_departments,
        DEPARTMENT_JOIN_KEYS,
    )
    return joined_df.withColumns(override_columns).drop("_center")
