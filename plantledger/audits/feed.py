"""Message feed audits: volume, data quality, load latency and ingestion outcomes."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from plantledger.functions.columns import is_distinct_from, safe_divide, total
from plantledger.functions.dates import seconds_between, utc_date
from plantledger.functions.decimals import multiply_by_quantity
from plantledger.functions.parsing import read_decimal
from plantledger.functions.text import NUL, cleaned, trimmed
from plantledger.operators.ordered import (
    with_window_columns,
    percentile,
    compute_value_ranks,
)
from plantledger.operators.ranking import max_row_per_key
from plantledger.rules.codes import MAIN_PRODUCTION, rule_is
from plantledger.rules.fields import effective_plant, signed_quantity, with_typed_values
from plantledger.rules.messages import (
    REJECTION_REASONS,
    filter_accepted,
    current_transactions,
    latest_events,
    rejection_reason,
)
from plantledger.rules.standards import with_standards_in_hours
from plantledger.rules.validation import readability, unreadable_values
from plantledger.sources.published import publish
from plantledger.sources.schemas import (
    ACTUAL_PRICE,
    BUDGET_STANDARD,
    CURRENT_STANDARD,
    EVENT_DATE,
    LOAD_TIME,
    VERSION_TIME,
)

_COLUMNS_PER_SCAN = 16


def summarize_ingestion_funnel(messages: DataFrame) -> DataFrame:
    """Count received, rejected, duplicate and retained messages per plant and load date."""
    group_cols = [
        effective_plant().alias("plant"),
        utc_date(LOAD_TIME).alias("load_date"),
    ]
    received = messages.select(
        *group_cols, coalesce(rejection_reason(), lit("accepted"))
    )
    retained = latest_events(filter_accepted(messages)).select(
        *group_cols, lit("kept").alias("fate")
    )
    outcome = col("fate")
    return (
        retained.union(received)
        .groupBy("plant", "load_date")
        .agg(
            count_if(outcome != "kept").alias("received"),
            *(
                count_if(outcome == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            (count_if(outcome == "accepted") - count_if(outcome == "kept")).alias(
                "duplicates"
            ),
            count_if(outcome == "kept").alias("kept"),
        )
    )


def quarantine_unparseable_values(
    messages: DataFrame, fx_rates: DataFrame, target: str
) -> DataFrame:
    """Publish unparseable values to ``<target>/quarantine`` and return a per-column summary."""
    quarantined = publish(unreadable_values(messages, fx_rates), f"{target}/quarantine")
    return readability(messages, fx_rates, quarantined)


def _unpivot_text_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null ``raw`` value, with its ``position`` in ``column_names``.

    Columns are scanned in batches to keep the downstream aggregation's hash tables small.
    """
    scans = [
        df.select(posexplode(array(*column_names[offset : offset + _COLUMNS_PER_SCAN])))
        .filter("col IS NOT NULL")
        .selectExpr(f"pos + {offset} AS position", "col AS raw")
        for offset in range(0, len(column_names), _COLUMNS_PER_SCAN)
    ]
    return reduce(DataFrame.union, scans)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column for nulls, blanks, padding, NULs, cardinality and max length.

    Values are pre-aggregated so the string functions run once per distinct value. Nulls dominate
    a sparse table, so they are skipped and their count is derived from the total row count.
    """
    column_names = [name for name, data_type in df.dtypes if data_type == "string"]
    value_counts = (
        _unpivot_text_columns(df, column_names).groupBy("position", "raw").count()
    )
    cleaned_value_stats = value_counts.groupBy(
        "position", cleaned("raw").alias("clean")
    ).agg(
        F.sum("count").alias("text_rows"),
        total("count", where=col("raw") != trimmed("raw")).alias("padded_rows"),
        total("count", where=col("raw").contains(NUL)).alias("nul_rows"),
        F.max(length("raw")).alias("max_length"),
    )
    column_totals = df.agg(count("*").alias("all_rows")).select(
        "all_rows",
        posexplode(split(lit(" ".join(column_names)), " ")).alias("position", "name"),
    )
    return (
        cleaned_value_stats.unionByName(column_totals, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.max("name").alias("column_name"),
            (total("all_rows") - total("text_rows")).alias("null_rows"),
            total("text_rows", where=isnull("clean")).alias("blank_rows"),
            total("padded_rows").alias("padded_rows"),
            total("nul_rows").alias("nul_rows"),
            count("clean").alias("distinct_values"),
            F.max("max_length").alias("max_length"),
        )
        .drop("position")
    )


def compute_load_latency(
    messages: DataFrame, late_after_seconds: int = 86_400
) -> DataFrame:
    """Compute exact latency stats from version update to first load, per plant and load date."""
    first_loads = (
        filter_accepted(messages)
        .dropna(subset=[VERSION_TIME])
        .groupBy("id", VERSION_TIME)
        .agg(F.min(struct(LOAD_TIME, effective_plant().alias("plant"))).alias("first"))
        .select(VERSION_TIME, "first.*")
    )
    latencies = first_loads.select(
        "plant",
        utc_date(LOAD_TIME).alias("load_date"),
        seconds_between(VERSION_TIME, LOAD_TIME).alias("delay"),
    )
    keys = ["plant", "load_date"]
    return (
        compute_value_ranks(latencies, keys, "delay")
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("versions"),
            percentile("delay", 50).alias("p50_seconds"),
            percentile("delay", 95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
            total("occurrences", where=col("delay") > late_after_seconds).alias(
                "late_versions"
            ),
        )
    )


def check_budget_units(
    messages: DataFrame, cutover: date, factor: int = 3
) -> DataFrame:
    """Validate each plant's budgets before, on and after the unit cutover date.

    If a plant switched units early or late, its budgets differ from its current standards by about
    10x. ``too_high`` and ``too_low`` count budgets that are off by more than ``factor`` times.
    """
    day = col(EVENT_DATE)
    budget = col(BUDGET_STANDARD)
    current = col(CURRENT_STANDARD)
    phase = (
        when(day < cutover, "before")
        .when(day == cutover, "on")
        .when(day > cutover, "after")
    )
    budgeted_txns = with_typed_values(current_transactions(messages)).filter(
        rule_is(MAIN_PRODUCTION) & (budget > 0)
    )
    return (
        with_standards_in_hours(budgeted_txns, cutover)
        .filter(current > 0)
        .groupBy(
            effective_plant().alias("plant"), phase.otherwise("undated").alias("phase")
        )
        .agg(
            count("*").alias("txns"),
            count_if(budget.isNull()).alias("unknown_unit"),
            count_if(budget > multiply_by_quantity(CURRENT_STANDARD, factor)).alias(
                "too_high"
            ),
            count_if(multiply_by_quantity(BUDGET_STANDARD, factor) < current).alias(
                "too_low"
            ),
            safe_divide(F.sum(budget), total(current, where=budget.isNotNull())).alias(
                "budget_ratio"
            ),
        )
    )


def get_correction_history(messages: DataFrame) -> DataFrame:
    """Return quantity and price changes between consecutive versions of each transaction."""
    timestamped = filter_accepted(messages).dropna(subset=[VERSION_TIME])
    version_values = struct(
        col(VERSION_TIME).alias("at"),
        signed_quantity().alias("qty"),
        read_decimal(ACTUAL_PRICE.amount).alias("price"),
    )
    versions = max_row_per_key(timestamped, ["id", VERSION_TIME], [LOAD_TIME]).select(
        "id",
        VERSION_TIME,
        version_values.alias("new"),
        cleaned("correction_reason_code").alias("reason"),
    )
    has_changed = is_distinct_from("old.qty", "new.qty") | is_distinct_from(
        "old.price", "new.price"
    )
    return (
        with_window_columns(versions, ["id"], [VERSION_TIME], previous={"old": "new"})
        .filter(isnotnull("old") & has_changed)
        .selectExpr(
            "id",
            "new.at AS changed_at",
            "old.at AS previous_at",
            "old.qty AS old_qty",
            "new.qty AS new_qty",
            "old.price AS old_price",
            "new.price AS new_price",
            "reason",
        )
    )
