"""Cost reports by part, hierarchy level and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    grouping_id,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    posexplode,
    sequence,
    sort_array,
    when,
    year,
)

from plantledger.functions.columns import safe_divide, total
from plantledger.functions.decimals import subtract_amounts
from plantledger.functions.text import padded_department
from plantledger.operators.intervals import VALID_FROM, VALID_TO, IntervalLookup
from plantledger.operators.joins import lookup
from plantledger.operators.ranking import max_row_per_key
from plantledger.rules.codes import event_month
from plantledger.rules.costing import with_local_cost
from plantledger.rules.fields import effective_plant
from plantledger.rules.master_data import HIERARCHY_SNAPSHOT_DATE, hierarchy_snapshots
from plantledger.rules.messages import current_transactions
from plantledger.sources.schemas import COST_USD, EVENT_DATE

# Cost hierarchy levels from top to bottom, mapped to their ledger columns.
_HIERARCHY = {
    "region": "hiermstr_region",
    "division": "hiermstr_division_display_name",
    "plant": "plant",
    "dept": "cmms_dept_code",
}


def cost_per_unit(ledger: DataFrame) -> DataFrame:
    """Return the USD cost, quantity and unit cost of priced rows per plant, part and month."""
    is_priced = isnotnull("txn_qty") & isnotnull(COST_USD)
    return (
        ledger.groupBy("plant", "part_num", event_month())
        .agg(
            count("*").alias("txn_rows"),
            count_if(~is_priced).alias("unpriced_rows"),
            total("txn_qty", where=is_priced).alias("qty"),
            total(COST_USD, where=is_priced).alias("cost_usd"),
        )
        .withColumn("cost_per_unit", safe_divide("cost_usd", "qty"))
    )


def hierarchy_rollup(ledger: DataFrame) -> DataFrame:
    """Return cost and share of parent at each ``level``, from grand total (0) to department (4)."""
    level_names = list(_HIERARCHY)
    leaf_totals = (
        ledger.withColumns({name: col(column) for name, column in _HIERARCHY.items()})
        .groupBy(*level_names)
        .agg(count("*").alias("txn_rows"), F.sum(COST_USD).alias("cost_usd"))
    )
    aggregates = [
        total("txn_rows").alias("txn_rows"),
        total("cost_usd").alias("cost_usd"),
    ]
    level = (len(level_names) - bit_count(grouping_id())).alias("level")
    parent_keys = [
        when(col("level") > depth, col(name))
        for depth, name in enumerate(level_names, 1)
    ]
    sibling_window = Window.partitionBy("level", *parent_keys)
    subtotals = (
        leaf_totals.rollup(*level_names)
        .agg(level, *aggregates)
        .filter("level > 0")
        .select("level", *level_names, "txn_rows", "cost_usd")
        .withColumn(
            "share_of_parent",
            safe_divide("cost_usd", F.sum("cost_usd").over(sibling_window)),
        )
    )
    # A rollup of empty input has no grand total row, so compute it separately.
    grand_total = leaf_totals.agg(lit(0).alias("level"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def monthly_trend(ledger: DataFrame) -> DataFrame:
    """Return gap-filled monthly cost per plant, with its change, trailing 3-month and YTD sums."""
    month_window = Window.partitionBy("plant").orderBy("month")
    months_to_next = months_between(lead("month").over(month_window), "month").cast(
        "int"
    )
    gap_filled = (
        ledger.filter(isnotnull(EVENT_DATE))
        .groupBy("plant", event_month())
        .agg(total(COST_USD).alias("cost_usd"))
        .withColumn("span", coalesce(months_to_next, lit(1)))
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "plant",
            add_months("month", "step").alias("month"),
            when(col("step") == 0, col("cost_usd")).otherwise(0).alias("cost_usd"),
        )
    )
    ytd_window = Window.partitionBy("plant", year("month")).orderBy("month")
    return gap_filled.withColumn("before", lag("cost_usd").over(month_window)).select(
        *gap_filled.columns,
        subtract_amounts("cost_usd", "before").alias("change_usd"),
        F.sum("cost_usd")
        .over(month_window.rowsBetween(-2, 0))
        .alias("trailing_3m_usd"),
        F.sum("cost_usd").over(ytd_window).alias("ytd_usd"),
    )


def _department_history(plant_dept: DataFrame) -> IntervalLookup:
    """Build a lookup of department area and coach, each valid until the table's next snapshot."""
    keys = ["gsdb", "scrap_dept_cmms"]
    attributes = ["area", "zone_process_coach"]
    snapshot_date = col(HIERARCHY_SNAPSHOT_DATE).alias(VALID_FROM)
    snapshots = hierarchy_snapshots(plant_dept).select(
        *keys, snapshot_date, *attributes
    )
    intervals = (
        snapshots.agg(sort_array(collect_set(VALID_FROM)).alias("dates"))
        .select("dates", posexplode("dates").alias("position", VALID_FROM))
        .select(VALID_FROM, get("dates", col("position") + 1).alias(VALID_TO))
    )
    valid_snapshots = snapshots.filter("gsdb != '' AND scrap_dept_cmms != ''")
    deduplicated = max_row_per_key(valid_snapshots, [*keys, VALID_FROM], attributes)
    return IntervalLookup(lookup(deduplicated, intervals, [VALID_FROM], "inner"), keys)


def by_historical_department(messages: DataFrame, plant_dept: DataFrame) -> DataFrame:
    """Aggregate message cost by the department's area and coach as of the event date."""
    transactions = with_local_cost(current_transactions(messages)).withColumns(
        {"plant": effective_plant(), "dept": padded_department("cmms_dept_code")}
    )
    lookup_columns = {"area": "area", "coach": "zone_process_coach"}
    return (
        _department_history(plant_dept)
        .attach(transactions, ["plant", "dept"], EVENT_DATE, lookup_columns)
        .groupBy("plant", "area", "coach", "currency")
        .agg(count("*").alias("txn_rows"), total("cost").alias("cost"))
    )
