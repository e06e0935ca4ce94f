"""Running totals, previous values and exact percentiles within groups of any size.

A plain window sends a whole group to one task. Here rows are range-partitioned into evenly sized
slices, each slice is scanned independently, and only the carry-over values between slices are
combined. Rows with equal keys and order values share a slice, so aggregate such rows first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    last,
    spark_partition_id,
    struct,
    when,
)

from plantledger.functions.columns import all_of
from plantledger.functions.decimals import AMOUNT_TYPE, add_amounts
from plantledger.session import shuffle_partitions
from plantledger.sources.scratch import materialize

_SLICE = "_slice"


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    overall: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window aggregates over each group, in ascending order with nulls first.

    Each keyword argument maps output column names to input columns:

    * ``running``: the sum up to and including the row; the column must not be null.
    * ``overall``: the sum over the whole group.
    * ``previous``: the last non-null value before the row.
    """
    running, overall, previous = running or {}, overall or {}, previous or {}
    inputs = {**running, **overall, **previous}

    def aggregate(name: str, column: str) -> Column:
        return last(column, ignorenulls=True) if name in previous else F.sum(column)

    # The local window covers the rows of one group within one slice (a "piece").
    local_window = Window.partitionBy(_SLICE, *keys).orderBy(*order)
    full_frame = _cumulative_frame(local_window, Window.unboundedFollowing)
    partial_aggs = [
        aggregate(name, inputs[name]).over(full_frame).alias(name) for name in inputs
    ]
    partitioned_df = (
        df.repartitionByRange(*keys, *order)
        .withColumn(_SLICE, spark_partition_id())
        .repartitionById(shuffle_partitions(df.sparkSession), _SLICE)
    )
    partial_df = materialize(
        partitioned_df.withColumns(
            {
                **{
                    n: aggregate(n, inputs[n]).over(_cumulative_frame(local_window, 0))
                    for n in running
                },
                **{
                    n: aggregate(n, inputs[n]).over(_cumulative_frame(local_window, -1))
                    for n in previous
                },
                "_piece": struct(*keys, *partial_aggs),
            }
        )
    )

    # Only a slice's first and last group can span other slices, so two rows per slice suffice.
    boundary_groups = array_distinct(array(F.min("_piece"), F.max("_piece")))
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = [
        aggregate(name, name)
        .over(
            _cumulative_frame(
                group_window, Window.unboundedFollowing if name in overall else -1
            )
        )
        .alias(name)
        for name in inputs
    ]
    carry_df = (
        partial_df.groupBy(_SLICE)
        .agg(boundary_groups.alias("pieces"))
        .select(_SLICE, inline("pieces"))
        .select(struct(_SLICE, *keys, *carry_cols).alias("_carry"))
    )
    condition = all_of(
        col(key).eqNullSafe(col(f"_carry.{key}")) for key in [_SLICE, *keys]
    )
    joined_df = partial_df.join(broadcast(carry_df), condition, "left")

    def add_carry(name: str) -> Column:
        if dict(partial_df.dtypes)[name] == AMOUNT_TYPE:
            return add_amounts(name, f"_carry.{name}")
        return col(name) + col(f"_carry.{name}")

    return joined_df.withColumns(
        {
            **{name: coalesce(add_carry(name), name) for name in running},
            **{name: coalesce(f"_carry.{name}", f"_piece.{name}") for name in overall},
            **{name: coalesce(name, f"_carry.{name}") for name in previous},
        }
    ).drop(_SLICE, "_piece", "_carry")


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, for use with ``percentile``.

    ``occurrences`` is the value's row count, ``last_rank`` is the cumulative count up to and
    including that value, and ``group_size`` is the group's total count.
    """
    return with_window_columns(
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("occurrences")),
        keys,
        [value_col],
        running={"last_rank": "occurrences"},
        overall={"group_size": "occurrences"},
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``compute_value_ranks`` rows to the exact value at rank ceil(percent * n / 100)."""
    reaches_rank = col("last_rank") * 100 >= col("group_size") * percent
    return F.min(when(reaches_rank, col(value_col)))
