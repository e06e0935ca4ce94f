"""Master data audits: gaps, conflicts and changes, and the number of messages affected."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from plantledger.functions.columns import is_distinct_from, total
from plantledger.functions.parsing import read_decimal
from plantledger.functions.text import trimmed
from plantledger.operators.intervals import (
    VALID_FROM,
    VALID_TO,
    IntervalLookup,
    compute_coverage,
    is_valid_window,
)
from plantledger.operators.joins import lookup
from plantledger.operators.ranking import max_value_subquery
from plantledger.rules import enrichment
from plantledger.rules.codes import event_month
from plantledger.rules.fields import PLANT_KEY, with_join_keys
from plantledger.rules.master_data import (
    PART_SNAPSHOT_DATE,
    current_parts,
    part_snapshots,
)
from plantledger.rules.messages import filter_accepted
from plantledger.sources.schemas import EVENT_DATE, PART_FIELDS, PRICES


def count_lookup_matches(
    messages: DataFrame, staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Count accepted messages matching zero, one or multiple staged rows, per lookup and plant.

    Lookup tables are pre-aggregated to counts per join key to avoid join fan-out.
    """
    part_counts = compute_coverage(
        enrichment.part_windows(staged["part_master"]), PART_FIELDS
    )
    enriched = enrichment.with_part_columns(
        with_join_keys(filter_accepted(messages)),
        IntervalLookup(part_counts, PART_FIELDS),
        {"part_matches": "depth"},
    )
    analysts = enrichment.fill_null_analyst_keys(staged["cycle_analysts"])
    keyed_lookups = {
        "analyst": (analysts, enrichment.ANALYST_JOIN_KEYS),
        "site": (staged["sites"], enrichment.SITE_JOIN_KEYS),
        "plant": (staged["plant_master"], enrichment.PLANT_JOIN_KEYS),
        "department": (staged["plant_depts"], enrichment.DEPARTMENT_JOIN_KEYS),
        "workcenter": (staged["workcenters"], enrichment.WORKCENTER_JOIN_KEYS),
    }
    for name, (table, join_keys) in keyed_lookups.items():
        enriched = lookup(
            enriched,
            table.groupBy(*join_keys).agg(count("*").alias(f"{name}_matches")),
            join_keys,
        )

    match_structs = [
        struct(
            lit(name).alias("lookup"), zeroifnull(f"{name}_matches").alias("matches")
        )
        for name in ("part", *keyed_lookups)
    ]
    match_count = col("matches")
    return (
        enriched.select(col(PLANT_KEY).alias("plant"), inline(array(*match_structs)))
        .groupBy("lookup", "plant")
        .agg(
            count_if(match_count == 0).alias("unmatched"),
            count_if(match_count == 1).alias("single"),
            count_if(match_count > 1).alias("multiple"),
            F.max(match_count).alias("max_matches"),
        )
    )


def check_fx_rate_coverage(
    messages: DataFrame, rates: IntervalLookup, stale_after_days: int = 7
) -> DataFrame:
    """Count message prices with a missing or stale exchange rate, per currency and month."""
    prices = stack(
        lit(len(PRICES)),
        *(name for price in PRICES for name in (price.amount, price.currency)),
    )
    daily_counts = (
        filter_accepted(messages)
        .select(EVENT_DATE, prices.alias("price", "code"))
        .filter(isnotnull(read_decimal("price")))
        .groupBy(trimmed("code").alias("currency"), EVENT_DATE)
        .count()
    )
    age_days = datediff(EVENT_DATE, "quoted_on")
    has_rate = isnotnull("rate")
    return (
        rates.attach(
            daily_counts,
            ["currency"],
            EVENT_DATE,
            {"rate": "rate", "quoted_on": VALID_FROM},
        )
        .groupBy("currency", event_month())
        .agg(
            total("count").alias("entries"),
            total("count", where=isnull(EVENT_DATE)).alias("undated"),
            total("count", where=isnotnull(EVENT_DATE) & ~has_rate).alias("no_rate"),
            total("count", where=has_rate & (age_days > stale_after_days)).alias(
                "old_rate"
            ),
            F.max(when(has_rate, age_days)).alias("max_age_days"),
        )
    )


def diff_part_snapshots(part_master: DataFrame) -> DataFrame:
    """Return rows added, removed or changed between the two latest part master snapshots."""
    snapshot_date = col(PART_SNAPSHOT_DATE)
    latest_date = max_value_subquery(part_master, PART_SNAPSHOT_DATE)
    previous_date = max_value_subquery(
        part_master.filter(snapshot_date < latest_date), PART_SNAPSHOT_DATE
    )
    recent_snapshots = part_master.filter(
        snapshot_date >= coalesce(previous_date, latest_date)
    )

    value = struct("effective_out_date", "part_desc")
    is_new = col("is_new")
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        part_snapshots(recent_snapshots)
        .withColumn("is_new", snapshot_date == latest_date)
        .groupBy(col("gsdb_site_code").alias("site"), *PART_FIELDS, "effective_in_date")
        .agg(
            F.max(when(~is_new, value)).alias("old"),
            F.max(when(is_new, value)).alias("new"),
        )
        .filter(is_distinct_from("old", "new"))
        .withColumns(
            {
                "change": change_type,
                "old_out_date": col("old.effective_out_date"),
                "new_out_date": col("new.effective_out_date"),
                "old_desc": col("old.part_desc"),
                "new_desc": col("new.part_desc"),
            }
        )
        .drop("old", "new")
    )


def find_validity_window_conflicts(part_master: DataFrame) -> DataFrame:
    """Find parts whose validity windows at a site are invalid, overlap or leave gaps."""
    keys = ["site", *PART_FIELDS]
    windows = (
        current_parts(part_master)
        .select(
            "gsdb_site_code", *PART_FIELDS, "effective_in_date", "effective_out_date"
        )
        .toDF(*keys, VALID_FROM, VALID_TO)
        .distinct()
    )
    days = datediff(VALID_TO, VALID_FROM)
    depth = col("depth")
    is_window = depth.isNull()
    return (
        windows.unionByName(compute_coverage(windows, keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count_if(is_window).alias("windows"),
            count_if(is_window & ~is_valid_window()).alias("invalid_windows"),
            total(days, where=depth >= 2).alias("overlap_days"),
            total(days, where=depth == 0).alias("gap_days"),
        )
        .filter("invalid_windows > 0 OR overlap_days > 0 OR gap_days > 0")
    )
