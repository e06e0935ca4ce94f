"""Work standards: current and budgeted labor hours per unit.

Messages report both in tenths of an hour. On the cutover date, the main production rule switched
its budget to whole hours. For events on that date, the receipt date determines the unit.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, nullif, when

from plantledger.functions.decimals import divide_by_ten
from plantledger.rules.codes import MAIN_PRODUCTION, rule_is
from plantledger.sources.schemas import BUDGET_STANDARD, CURRENT_STANDARD, EVENT_DATE

BUDGET_CUTOVER = date(2025, 8, 23)


def with_standards_in_hours(
    typed_df: DataFrame, cutover: date = BUDGET_CUTOVER
) -> DataFrame:
    """Convert both standards to hours. The budget is null if its unit cannot be determined."""
    event_date = col(EVENT_DATE)
    receipt_date = col("receipt_date")
    is_affected = coalesce(
        rule_is(MAIN_PRODUCTION) & (event_date >= cutover), lit(False)
    )
    in_hours = is_affected & (greatest(event_date, receipt_date) > cutover)
    in_tenths = ~is_affected | (receipt_date == cutover)
    budget = when(in_hours, col(BUDGET_STANDARD)).when(
        in_tenths, divide_by_ten(BUDGET_STANDARD)
    )
    return typed_df.withColumns(
        {CURRENT_STANDARD: divide_by_ten(CURRENT_STANDARD), BUDGET_STANDARD: budget}
    )


def with_work_standards(
    typed_df: DataFrame, cutover: date = BUDGET_CUTOVER
) -> DataFrame:
    """Convert standards to hours; a null or zero budget falls back to ``analyst_std``, then 0."""
    zero = lit(0)
    budget = coalesce(nullif(BUDGET_STANDARD, zero), "analyst_std", zero)
    return with_standards_in_hours(typed_df, cutover).withColumn(
        BUDGET_STANDARD, budget
    )
