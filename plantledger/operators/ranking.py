"""Select rows by rank.

Spark applies a limit on ``row_number`` both before and after the shuffle, so each input
partition sends at most the requested number of rows per key, however large the key's group is.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from plantledger.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Iterable[ColumnOrName],
    order: Iterable[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def max_row_per_key(
    df: DataFrame, keys: Iterable[ColumnOrName], order: Iterable[ColumnOrName]
) -> DataFrame:
    """Return the top row per key by ``order`` descending, nulls last. Null keys compare equal."""
    descending = [desc_nulls_last(column) for column in order]
    return top_n_per_key(df, keys, descending, 1, "_rank").drop("_rank")


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return the column's maximum as a scalar subquery that Spark can push down into a scan."""
    return df.select(F.max(column)).scalar()


def latest_snapshot(df: DataFrame, date_column: str) -> DataFrame:
    """Return the rows with the latest snapshot date. Rows with a null date are excluded."""
    return df.filter(col(date_column) == max_value_subquery(df, date_column))
