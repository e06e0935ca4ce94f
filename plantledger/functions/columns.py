"""Small helpers for writing expressions and aggregates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, expr, lit, try_divide, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL's IS DISTINCT FROM."""
    return ~equal_null(left, right)


def floor_div(dividend: str, divisor: int) -> Column:
    """Floor-divide a column or SQL expression. The result is exact over the full 64-bit range."""
    return expr(f"({dividend} - pmod({dividend}, {divisor})) div {divisor}")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    if where is not None:
        column = when(where, as_column(column))
    return coalesce(F.sum(column), lit(0))
