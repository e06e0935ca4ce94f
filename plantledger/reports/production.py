"""Production reports: output, work hours and scrap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc

from plantledger.functions.columns import safe_divide, total
from plantledger.functions.decimals import subtract_amounts, multiply_by_quantity
from plantledger.functions.text import cleaned
from plantledger.operators.joins import lookup
from plantledger.operators.ranking import top_n_per_key
from plantledger.rules.codes import (
    ADJUSTMENT,
    CYCLE_COUNT,
    PRODUCTION,
    SCRAP,
    event_month,
    rule_is,
)
from plantledger.sources.schemas import BUDGET_STANDARD, COST_USD, CURRENT_STANDARD


def work_standard_variance(ledger: DataFrame) -> DataFrame:
    """Compare hours at the current and budgeted work standards by plant, department and month."""
    keys = ["plant", "cmms_dept_code"]
    return (
        ledger.dropna(subset=["txn_qty", CURRENT_STANDARD, BUDGET_STANDARD])
        .groupBy(*keys, event_month())
        .agg(
            total(multiply_by_quantity(CURRENT_STANDARD, "txn_qty")).alias(
                "current_hours"
            ),
            total(multiply_by_quantity(BUDGET_STANDARD, "txn_qty")).alias(
                "budget_hours"
            ),
            count_if(col(BUDGET_STANDARD) == 0).alias("unbudgeted_rows"),
        )
        .withColumn("variance_hours", subtract_amounts("current_hours", "budget_hours"))
        .select(
            *keys,
            "month",
            "current_hours",
            "budget_hours",
            "variance_hours",
            safe_divide("variance_hours", "budget_hours").alias("variance_ratio"),
            "unbudgeted_rows",
        )
    )


def shift_output(ledger: DataFrame) -> DataFrame:
    """Aggregate output, scrap and earned hours per work center, shift and month."""
    is_output = rule_is(*PRODUCTION)
    shift = cleaned("shift_code").alias("shift")
    hours = multiply_by_quantity(BUDGET_STANDARD, "txn_qty")
    return (
        ledger.filter(rule_is(*PRODUCTION, *SCRAP))
        .groupBy("plant", "cmms_dept_code", "work_center_num", shift, event_month())
        .agg(
            total("txn_qty", where=is_output).alias("made_qty"),
            total("txn_qty", where=~is_output).alias("scrap_qty"),
            total(hours, where=is_output).alias("earned_hours"),
        )
        .withColumn(
            "scrap_rate", safe_divide("scrap_qty", col("made_qty") + col("scrap_qty"))
        )
    )


def scrap_and_adjustments(
    ledger: DataFrame, codes: Sequence[str] = (*SCRAP, CYCLE_COUNT, ADJUSTMENT)
) -> DataFrame:
    """Pivot quantity and cost by rule code for each plant and month."""
    pivot_aggs = [
        total(column, where=rule_is(code)).alias(f"{prefix}_{code.lower()}")
        for code in codes
        for prefix, column in (("qty", "txn_qty"), ("usd", COST_USD))
    ]
    return (
        ledger.filter(rule_is(*codes))
        .groupBy("plant", event_month())
        .agg(
            *pivot_aggs,
            total("part_four_wall_variance_qty").alias("four_wall_variance_qty"),
            total("part_labor_hour_adj_qty").alias("labor_hour_adj_qty"),
        )
    )


def top_scrap_causes(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return each plant's top (part, reason) pairs by scrap cost, with their cumulative share."""
    scrap = ledger.filter(rule_is(*SCRAP))
    causes = scrap.groupBy(
        "plant", "part_num", cleaned("reason_code").alias("reason")
    ).agg(total("txn_qty").alias("scrap_qty"), total(COST_USD).alias("scrap_usd"))
    plant_totals = scrap.groupBy("plant").agg(F.sum(COST_USD).alias("plant_usd"))
    order_by = [desc("scrap_usd"), asc("part_num"), asc("reason")]
    top_causes = top_n_per_key(causes, ["plant"], order_by, limit, "position")
    running_total = F.sum("scrap_usd").over(
        Window.partitionBy("plant").orderBy("position")
    )
    return lookup(
        top_causes.withColumn("so_far", running_total),
        plant_totals,
        ["plant"],
        nulls_match=True,
    ).select(
        "plant",
        "position",
        "part_num",
        "reason",
        "scrap_qty",
        "scrap_usd",
        safe_divide("so_far", "plant_usd").alias("cumulative_share"),
    )
