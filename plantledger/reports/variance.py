"""Cost variance reports: month-over-month drivers and cross-plant benchmarks."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_join,
    col,
    count,
    expr,
    grouping,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from plantledger.functions.columns import all_of, safe_divide, total
from plantledger.functions.decimals import (
    subtract_amounts,
    divide_by_quantity,
    multiply_by_quantity,
)
from plantledger.functions.text import cleaned
from plantledger.operators.joins import lookup
from plantledger.operators.ranking import max_row_per_key
from plantledger.rules.codes import PRODUCTION, event_month, rule_is
from plantledger.rules.fields import EMPTY_PART_NUM
from plantledger.sources.schemas import ACTUAL_PRICE, COST_USD, EVENT_DATE
from plantledger.sources.scratch import materialize

DIMENSIONS = ("plant", "dept", "supplier", "currency", "shift")
REMAINDER = "all other"

# A segment with one more dimension is preferred if it retains this share of the variance.
NARROWING_SHARE = 0.8

_PART_AT_PLANT = ("plant", "part_num")


def _with_previous_month(
    monthly: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``previous_<measure>`` to monthly rows. Measures are null for months missing a key."""
    previous_month = monthly.withColumn(
        "month", add_months("month", 1)
    ).withColumnsRenamed({name: f"previous_{name}" for name in measures})
    sum_cols = [*measures, *(f"previous_{name}" for name in measures)]
    return (
        monthly.unionByName(previous_month, allowMissingColumns=True)
        .groupBy("month", *keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _monthly_production(ledger: DataFrame) -> DataFrame:
    """Sum production ``qty`` and ``cost`` per plant, part and month, skipping incomplete rows."""
    return (
        ledger.filter(rule_is(*PRODUCTION) & (col("txn_qty") > 0))
        .dropna(subset=[*_PART_AT_PLANT, EVENT_DATE, COST_USD])
        .groupBy(*_PART_AT_PLANT, event_month())
        .agg(F.sum("txn_qty").alias("qty"), F.sum(COST_USD).alias("cost"))
    )


def price_volume_mix(ledger: DataFrame) -> DataFrame:
    """Split each plant's monthly change in production cost into price, volume and part mix.

    For parts made in both months, volume is the quantity change at the previous month's unit cost
    and price is the residual. Mix is the cost change from parts made in only one of the months.
    """
    monthly = _monthly_production(ledger)
    in_both_months = isnotnull("qty") & isnotnull("previous_qty")
    parts = _with_previous_month(monthly, _PART_AT_PLANT, ["qty", "cost"]).withColumns(
        {
            "change": subtract_amounts("zeroifnull(cost)", "zeroifnull(previous_cost)"),
            "old_price": divide_by_quantity("previous_cost", "previous_qty"),
            "more_units": col("qty") - col("previous_qty"),
        }
    )
    return (
        parts.groupBy("plant", "month")
        .agg(
            total("change", where=in_both_months).alias("continuing_usd"),
            total(multiply_by_quantity("old_price", "more_units")).alias("volume_usd"),
            total("change", where=~in_both_months).alias("mix_usd"),
            total("change").alias("change_usd"),
            least(count("qty"), count("previous_qty")).alias("fewest_parts"),
        )
        .filter("fewest_parts > 0")
        .withColumn("price_usd", subtract_amounts("continuing_usd", "volume_usd"))
        .select("plant", "month", "price_usd", "volume_usd", "mix_usd", "change_usd")
    )


def against_other_plants(ledger: DataFrame) -> DataFrame:
    """Compare each plant's monthly production cost with its output at peer plants' unit cost.

    Only parts that another plant made in the same month are included, which controls for part mix.
    """
    part_month_window = Window.partitionBy("part_num", "month")
    return (
        _monthly_production(ledger)
        .filter(col("part_num") != EMPTY_PART_NUM)
        .withColumn("peer_qty", F.sum("qty").over(part_month_window) - col("qty"))
        .withColumn("all_cost", F.sum("cost").over(part_month_window))
        .filter("peer_qty > 0")
        .withColumn("peer_cost", subtract_amounts("all_cost", "cost"))
        .withColumn("peer_price", divide_by_quantity("peer_cost", "peer_qty"))
        .groupBy("plant", "month")
        .agg(
            count("*").alias("shared_parts"),
            total("cost").alias("cost_usd"),
            total(multiply_by_quantity("peer_price", "qty")).alias("peer_cost_usd"),
        )
        .withColumn("excess_usd", subtract_amounts("cost_usd", "peer_cost_usd"))
        .withColumn("cost_index", safe_divide("cost_usd", "peer_cost_usd"))
    )


def _cost_cells(ledger: DataFrame) -> DataFrame:
    """Aggregate current and previous month cost for each combination of all dimensions."""
    dimension_cols = {
        "dept": col("cmms_dept_code"),
        "supplier": cleaned("gsdb_shipped_from_code"),
        "currency": cleaned(ACTUAL_PRICE.currency),
        "shift": cleaned("shift_code"),
    }
    monthly = (
        ledger.dropna(subset=[EVENT_DATE, COST_USD])
        .withColumns(dimension_cols)
        .groupBy(event_month(), *DIMENSIONS)
        .agg(F.sum(COST_USD).alias("cost_usd"))
    )
    return _with_previous_month(monthly, DIMENSIONS, ["cost_usd"])


def _cost_sums() -> list[Column]:
    return [total(name).alias(name) for name in ("previous_cost_usd", "cost_usd")]


def _top_variance_segment(cells: DataFrame, max_dimensions: int) -> DataFrame:
    """Return the segment with the largest absolute variance per month, favoring narrow segments."""
    grouping_sets = [
        list(names)
        for size in range(1, max_dimensions + 1)
        for names in combinations(DIMENSIONS, size)
    ]
    has_all_values = all_of(
        (grouping(name) == 1) | isnotnull(name) for name in DIMENSIONS
    )
    dimension_names = array_compact(
        array(*(when(isnotnull(name), name) for name in DIMENSIONS))
    )
    segments = (
        cells.groupingSets(
            [["month", *names] for names in grouping_sets], "month", *DIMENSIONS
        )
        .agg(has_all_values.alias("has_all_values"), *_cost_sums())
        .filter("has_all_values AND cost_usd != previous_cost_usd")
        .withColumn("named", dimension_names)
    )
    abs_variance = F.abs(subtract_amounts("cost_usd", "previous_cost_usd")).cast(
        "double"
    )
    score = abs_variance / F.pow(lit(NARROWING_SHARE), F.size("named"))
    return max_row_per_key(segments, ["month"], [score, *DIMENSIONS])


def _exclude_segments(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Drop cells that match any of the given segments in the same month."""
    segment_keys = segments.select("month", struct(*DIMENSIONS).alias("chosen"))
    in_segment = all_of(
        expr(f"chosen.{n} IS NULL OR chosen.{n} = {n}") for n in DIMENSIONS
    )
    return lookup(cells, segment_keys, ["month"], "anti", where=in_segment)


def variance_bridge(
    ledger: DataFrame, steps: int = 5, max_dimensions: int = 3
) -> DataFrame:
    """Decompose month-over-month cost variance into up to ``steps`` segments and a remainder.

    A segment is a set of values for its ``dimensions``, such as one supplier at one plant; nulls
    never define a segment. Each step greedily selects the top-scoring segment from the remaining
    cells, so nothing is double-counted and a month's rows sum exactly to its variance. Only
    months with cost in both that month and the previous one are included.
    """
    # Each step expands the cells once per grouping set, so repartition to distribute the work.
    num_partitions = ledger.sparkSession.sparkContext.defaultParallelism
    cells = materialize(
        _cost_cells(ledger).repartition(num_partitions, "month", "plant", "dept")
    )
    comparable_months = (
        cells.groupBy("month")
        .agg(least(count("cost_usd"), count("previous_cost_usd")).alias("fewest_cells"))
        .filter("fewest_cells > 0")
        .select("month")
    )
    segments, remaining_cells = [], cells
    for position in range(1, steps + 1):
        labels = {"position": lit(position), "dimensions": array_join("named", ", ")}
        segments.append(
            materialize(
                _top_variance_segment(remaining_cells, max_dimensions)
            ).withColumns(labels)
        )
        remaining_cells = _exclude_segments(cells, reduce(DataFrame.union, segments))

    bridge = remaining_cells.groupBy("month").agg(
        lit(steps + 1).alias("position"),
        lit(REMAINDER).alias("dimensions"),
        *_cost_sums(),
    )
    for segment in segments:
        bridge = bridge.unionByName(segment, allowMissingColumns=True)
    total_variance = F.sum("variance_usd").over(Window.partitionBy("month"))
    return (
        lookup(bridge, comparable_months, ["month"], "semi")
        .select(
            "month",
            "position",
            "dimensions",
            *DIMENSIONS,
            "previous_cost_usd",
            "cost_usd",
        )
        .withColumn("variance_usd", subtract_amounts("cost_usd", "previous_cost_usd"))
        .withColumn("share_of_variance", safe_divide("variance_usd", total_variance))
    )
