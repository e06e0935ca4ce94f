"""Date interval construction, overlap resolution and point-in-time lookups.

An interval includes ``valid_from`` and excludes ``valid_to``; a null end is open-ended. Window
functions run over a key's distinct dates, so their size is bounded by date range, not row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    unix_date,
    xxhash64,
)

from plantledger.operators.joins import lookup
from plantledger.sources.scratch import materialize

VALID_FROM = "valid_from"
VALID_TO = "valid_to"

_MAX_RANGE_JOIN_INTERVALS = 16
_MAX_BUCKETED_KEYS = 1_000
_MAX_EXTRA_ROWS = 100_000


def next_interval_start(keys: Sequence[str], start: str, *tie_breakers: str) -> Column:
    """Return the start of the key's next row, which ends this interval, or null for the last."""
    return lead(start).over(Window.partitionBy(*keys).orderBy(start, *tie_breakers))


def is_valid_window() -> Column:
    """Return whether a validity window has both bounds and covers at least one day."""
    return coalesce(col(VALID_FROM) < col(VALID_TO), lit(False))


def compute_coverage(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint intervals from each key's first start to its last end, with their ``depth``.

    The depth is the number of valid windows that cover the interval, or 0 in a gap.
    """
    deltas = stack(lit(2), VALID_FROM, lit(1), VALID_TO, lit(-1))
    depth = F.sum("step").over(Window.partitionBy(*keys).orderBy(VALID_FROM))
    return (
        windows.filter(is_valid_window())
        .select(*keys, deltas.alias(VALID_FROM, "step"))
        .groupBy(*keys, VALID_FROM)
        .agg(F.sum("step").alias("step"))
        .withColumns({VALID_TO: next_interval_start(keys, VALID_FROM), "depth": depth})
        .dropna(subset=[VALID_TO])
        .drop("step")
    )


def resolve_overlaps(windows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Split overlapping validity windows into disjoint intervals, each with its effective value.

    The latest start takes precedence, then the greatest value; ``started`` is the selected
    window's start. Keys must not be null.

    Uses a segment tree over the numbered segments between a key's change dates. A window covers a
    few aligned blocks of 1, 2, 4, ... segments, and each segment takes the highest-priority window
    from its enclosing blocks. This avoids pairwise comparisons and spreads a key across all tasks.
    """
    priority = struct(col(VALID_FROM).alias("started"), value).alias("winner")
    windows = windows.filter(is_valid_window()).select(
        *keys, VALID_FROM, VALID_TO, priority
    )
    window_spec = Window.partitionBy(*keys).orderBy("day")
    segments = (
        windows.select(*keys, explode(array(VALID_FROM, VALID_TO)).alias("day"))
        .distinct()
        .withColumn("number", row_number().over(window_spec) - 1)
        .withColumn("next_day", lead("day").over(window_spec))
        .withColumn("dates", count("*").over(Window.partitionBy(*keys)))
    )
    for bound, name in ((VALID_FROM, "first"), (VALID_TO, "stop")):
        indices = segments.select(
            *keys, col("day").alias(bound), col("number").alias(name)
        )
        windows = lookup(windows, indices, [*keys, bound], "inner")

    def explode_levels(length: str) -> Column:
        return expr(f"explode(sequence(0, length(bin({length})) - 1))")

    blocks = (
        windows.withColumn("level", explode_levels("stop - first"))
        .withColumn("low", expr("-shiftright(-first, level)"))
        .withColumn("high", expr("shiftright(stop, level)"))
        .filter("low < high")
        .withColumn("block", expr("explode(array_distinct(array(low, high - 1)))"))
        .groupBy(*keys, "level", "block")
        .agg(F.max("winner").alias("winner"))
    )
    return (
        segments.filter(isnotnull("next_day"))
        .withColumn("level", explode_levels("dates - 1"))
        .withColumn("block", expr("shiftright(number, level)"))
        .join(blocks.hint("merge"), [*keys, "level", "block"])
        .groupBy(*keys, col("day").alias(VALID_FROM), col("next_day").alias(VALID_TO))
        .agg(F.max("winner").alias("winner"))
        .select(*keys, VALID_FROM, VALID_TO, "winner.*")
    )


def _bounds_without_outliers(days: str) -> tuple[Column, Column]:
    """Return a sorted array's ``low`` and ``high`` bounds, clipped to 2 IQRs past the quartiles."""
    first, q1, q3, last = (
        expr(f"get({days}, int((size({days}) - 1) * {quantile}))")
        for quantile in (0, 0.25, 0.75, 1)
    )
    margin = 2 * (q3 - q1)
    return greatest(first, q1 - margin).alias("low"), least(last, q3 + margin).alias(
        "high"
    )


class IntervalLookup:
    """Disjoint intervals per key, materialized once for repeated point-in-time lookups.

    A plain range join compares a row with every interval of its key. For keys with many
    intervals, such as a currency with daily quotes, a date bucket is added to the join key so a
    row is only compared with nearby intervals. With many keys, only those with the most intervals
    are bucketed. Bucketing never changes the result and adds a bounded number of rows.
    """

    def __init__(self, intervals: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        intervals = materialize(intervals)
        # Clip outlier dates so they do not widen the bucketed date range for all keys.
        top_keys = (
            intervals.groupBy(xxhash64(*keys).alias("key"))
            .agg(sort_array(collect_list(unix_date(VALID_FROM))).alias("starts"))
            .select(
                "key", size("starts").alias("size"), *_bounds_without_outliers("starts")
            )
            .orderBy(desc("size"))
            .take(_MAX_BUCKETED_KEYS)
        )
        bucketed_keys = [
            row for row in top_keys if row.size > _MAX_RANGE_JOIN_INTERVALS
        ]
        self._low = min((row.low for row in bucketed_keys), default=0)
        self._high = max((row.high for row in bucketed_keys), default=0)
        self._buckets_for_all = (
            bool(bucketed_keys) and len(top_keys) < _MAX_BUCKETED_KEYS
        )
        if self._buckets_for_all:
            bucketed_keys = top_keys
        self._digests = [f"{row.key}L" for row in bucketed_keys]
        key_days = (self._high - self._low + 1) * len(bucketed_keys)
        self.bucket_bits = (key_days // _MAX_EXTRA_ROWS).bit_length()

        first = self._bucket(keys, VALID_FROM)
        last = self._bucket(keys, f"{VALID_TO} - 1")
        self._table = intervals.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _bucket"
        )

    def attach(
        self, rows: DataFrame, keys: Sequence[str], day: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add the values in effect for each row's keys on ``day``, or nulls if there is no match.

        Keys are column names or SQL expressions. ``columns`` maps output column names to
        interval columns.
        """
        table = self._table.selectExpr(
            *self._keys,
            "_bucket",
            f"{VALID_FROM} AS _from",
            f"{VALID_TO} AS _to",
            *(f"{column} AS {name}" for name, column in columns.items()),
        )
        join_keys = {
            **dict(zip(self._keys, keys, strict=True)),
            "_bucket": self._bucket(keys, day),
        }
        in_interval = expr(f"{day} >= _from AND (_to IS NULL OR {day} < _to)")
        return lookup(rows, table, join_keys, where=in_interval).drop("_from", "_to")

    def _bucket(self, keys: Sequence[str], day: str) -> str:
        """Build the bucket SQL, clamping out-of-range days and open ends to the outer buckets."""
        if not self._digests:
            return "0"
        clamped = f"greatest(least(unix_date({day}), {self._high}), {self._low})"
        bucket = f"shiftright({clamped}, {self.bucket_bits})"
        if self._buckets_for_all:
            return bucket
        return f"if(xxhash64({', '.join(keys)}) IN ({', '.join(self._digests)}), {bucket}, 0)"
