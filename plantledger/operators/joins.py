"""Skew-tolerant many-to-one lookup joins."""

from collections.abc import Mapping, Sequence
from functools import lru_cache, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from plantledger.session import shuffle_partitions
from plantledger.sources.files import Location
from plantledger.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.plantledger.broadcastFileBytes"

_DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024
_MAX_BROADCAST_FILES = 256
_MAX_BROADCAST_ROWS = 1_000_000
_HOT_KEY_THRESHOLD = 10_000


@lru_cache(maxsize=4096)
def _read_row_count(spark: SparkSession, file: str, size: int) -> int:
    """Read the row count from a Parquet footer, cached across joins by file name and size."""
    return Location(spark, file).parquet_rows()


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's inputs are Parquet files within the file, byte and row limits."""
    spark = table.sparkSession
    max_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    paths = table.inputFiles()
    if not 0 < len(paths) <= _MAX_BROADCAST_FILES or not all(
        p.endswith(".parquet") for p in paths
    ):
        return False
    sizes = {file: Location(spark, file).size() for file in map(unquote, paths)}
    return (
        sum(sizes.values()) <= max_bytes
        and sum(_read_row_count(spark, *file) for file in sizes.items())
        <= _MAX_BROADCAST_ROWS
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``table``, whose keys are not.

    ``on`` lists the join keys, or maps the table's keys to columns or SQL expressions over
    ``rows``. The table's keys are dropped from the result. ``where`` is an extra join condition.

    The table is broadcast if it passes ``is_broadcastable``. Otherwise both sides are shuffled and
    adaptive query execution (AQE) splits skewed partitions. AQE can only do so for a join that
    reads directly from two shuffles, so keys are compared null-safely: Spark then joins on derived
    expressions and does not fuse the join with an aggregation on the same keys.
    """
    key_mapping = on if isinstance(on, Mapping) else {key: key for key in on}
    aliases = {key: f"_lookup_{key}" for key in key_mapping}
    if is_broadcastable(table):
        table, eq_op = broadcast(table), "<=>" if nulls_match else "="
    else:
        table, eq_op = (
            table if nulls_match else table.dropna(subset=list(key_mapping))
        ), "<=>"

    keys_match = expr(
        " AND ".join(f"({key_mapping[key]}) {eq_op} {aliases[key]}" for key in on)
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_wide_rows(
    df: DataFrame,
    wide_df: DataFrame,
    keys: Sequence[str],
    skew_candidates: DataFrame | None = None,
) -> DataFrame:
    """Inner join each row of ``df`` to its single match in ``wide_df`` using null-safe keys.

    A hot key expands a small shuffle input into many wide rows, which adaptive query execution
    cannot predict. Rows with hot keys are therefore repartitioned across all tasks. Hot keys are
    detected in ``skew_candidates``, the rows of ``df`` that may share a key (all by default).
    """
    join = partial(lookup, on=keys, nulls_match=True)
    skew_candidates = df if skew_candidates is None else skew_candidates
    hot_keys = (
        skew_candidates.groupBy(*keys)
        .count()
        .filter(col("count") > _HOT_KEY_THRESHOLD)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return join(wide_df, df, how="inner")

    hot_keys = materialize(hot_keys)
    skewed_df = join(df, hot_keys, how="semi").repartition(
        shuffle_partitions(df.sparkSession)
    )
    hot_key_lookup = materialize(join(wide_df, hot_keys, how="semi"))
    unskewed_matches = join(wide_df, join(df, hot_keys, how="anti"), how="inner")
    return unskewed_matches.unionByName(join(skewed_df, hot_key_lookup, how="inner"))
