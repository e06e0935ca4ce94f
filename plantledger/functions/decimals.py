"""Exact arithmetic on amounts, which are decimal(38,9).

Spark makes room for a result's integer digits by giving up decimals: the plain product of two
amounts keeps six places and their plain difference eight. Each function here therefore narrows its
operands to types whose result is exact. The rare operand that does not fit is counted in
thousandths instead, where the six places that Spark always keeps are an amount's nine.

Operands are column names or short SQL expressions. A null operand, or a result too large for an
amount, gives null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

AMOUNT_TYPE = "decimal(38,9)"


def _narrow_decimal_sql(amount: str, precision: int) -> str:
    return f"try_cast({amount} AS decimal({precision},9))"


def _cast_quantity_sql(quantity: str | int) -> str:
    return f"cast({quantity} AS decimal(19,0))"


def _exact_result_sql(narrow_sql: str, scaled_sql: str) -> str:
    """Coalesce the narrow result with the scaled one, rescaled losslessly by an E-3 suffix."""
    fallback_sql = f"concat(cast({scaled_sql} AS string), 'E-3')"
    return f"coalesce(cast({narrow_sql} AS {AMOUNT_TYPE}), cast({fallback_sql} AS {AMOUNT_TYPE}))"


def _multiply_sql(amount: str, rate: str) -> str:
    narrow_sql = f"{_narrow_decimal_sql(amount, 20)} * {_narrow_decimal_sql(rate, 17)}"
    return _exact_result_sql(narrow_sql, f"try_multiply({amount} * 1000, {rate})")


def add_amounts(left: str, right: str) -> Column:
    """Add two amounts."""
    narrow_sql = f"{_narrow_decimal_sql(left, 37)} + {_narrow_decimal_sql(right, 37)}"
    return expr(
        _exact_result_sql(narrow_sql, f"try_add({left} * 1000, {right} * 1000)")
    )


def subtract_amounts(left: str, right: str) -> Column:
    """Subtract the right amount from the left."""
    narrow_sql = f"{_narrow_decimal_sql(left, 37)} - {_narrow_decimal_sql(right, 37)}"
    return expr(
        _exact_result_sql(narrow_sql, f"try_subtract({left} * 1000, {right} * 1000)")
    )


def multiply_by_quantity(amount: str, quantity: str | int) -> Column:
    """Multiply an amount by an integer quantity."""
    narrow_sql = f"{_narrow_decimal_sql(amount, 18)} * {_cast_quantity_sql(quantity)}"
    return expr(
        _exact_result_sql(
            narrow_sql, f"try_multiply({amount} * 1000, {_cast_quantity_sql(quantity)})"
        )
    )


def multiply_by_rate(amount: str, rate: str) -> Column:
    """Multiply an amount by a decimal rate, rounding once (HALF_UP) to nine places."""
    return expr(_multiply_sql(amount, rate))


def multiply_by_rates(amounts: Iterable[str], rates: Iterable[str]) -> Column:
    """Multiply amounts by rates element-wise, as in ``multiply_by_rate``, and return an array.

    As separate expressions, even a few products generate a method too large for the JVM to compile.
    """
    arrays_sql = f"array({', '.join(amounts)}), array({', '.join(rates)})"
    return expr(
        f"zip_with({arrays_sql}, (amount, rate) -> {_multiply_sql('amount', 'rate')})"
    )


def divide_by_ten(amount: str) -> Column:
    """Divide an amount by ten, rounding HALF_UP to nine places."""
    return expr(
        _exact_result_sql(
            f"{_narrow_decimal_sql(amount, 36)} * 0.1BD", f"{amount} * 1000 * 0.1BD"
        )
    )


def divide_by_quantity(amount: str, quantity: str) -> Column:
    """Divide an amount by an integer, rounding HALF_UP to nine places. Division by 0 gives null."""
    return expr(
        f"cast(try_divide({amount}, {_cast_quantity_sql(quantity)}) AS {AMOUNT_TYPE})"
    )
