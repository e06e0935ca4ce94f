"""Streaming aggregates in which a transaction's new version replaces its previous one."""

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from plantledger.functions.dates import period_start
from plantledger.functions.decimals import subtract_amounts, multiply_by_quantity
from plantledger.rules.codes import PRODUCTION, rule_is
from plantledger.rules.costing import build_rate_lookup_from_quotes, with_actual_cost
from plantledger.rules.fields import effective_plant, with_typed_values
from plantledger.rules.messages import VERSION_ORDER, filter_accepted
from plantledger.rules.standards import BUDGET_CUTOVER, with_standards_in_hours
from plantledger.sources.schemas import (
    ACTUAL_PRICE,
    BUDGET_STANDARD,
    COST_USD,
    CURRENT_STANDARD,
    EVENT_DATE,
    VERSION_TIME,
)
from plantledger.sources.tables import Source, open_sources
from plantledger.streaming.job import BASIC_COLUMNS, StreamJob, cache_with_ttl
from plantledger.streaming.state import track_latest_changes
from plantledger.streaming.tables import MergeOnReadTable, sum_by_key


class CorrectedTotals(StreamJob):
    """Counts (``txns``) and sums ``figures`` by ``group`` over the newest version of each id.

    Keyed state remembers what each id contributes. If a batch has a newer version, the totals
    receive the new contribution and the reversal of the old one, which may be in another group.
    """

    group: tuple[str, ...]
    figures: tuple[str, ...]

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._totals = MergeOnReadTable(spark, f"{target}/totals", self._sum)

    @abstractmethod
    def measure(self, messages: DataFrame) -> DataFrame:
        """Add the grouping and measure columns, and a ``counts`` flag marking rows to include."""

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        contribution = when(col("counts"), struct(*self.group, *self.figures))
        measures = self.measure(filter_accepted(feed.selectExpr(*self.columns)))
        changes = track_latest_changes(
            measures.withColumn("adds", contribution), VERSION_ORDER, "adds"
        )
        return {"totals": self._totals.writer(changes, self._corrections)}

    def result(self) -> DataFrame:
        return self._totals.read().filter("txns > 0")

    def _corrections(self, changes: DataFrame) -> DataFrame:
        corrections = (
            changes.selectExpr("stack(2, 1, now, -1, before) AS (txns, adds)")
            .filter(isnotnull("adds"))
            .select("txns", "adds.*")
        )
        signed_measures = {
            name: when(col("txns") > 0, col(name)).otherwise(-col(name))
            for name in self.figures
        }
        return self._sum(corrections.withColumns(signed_measures))

    def _sum(self, df: DataFrame) -> DataFrame:
        return sum_by_key(self.group, ["txns", *self.figures])(df)


class HourlyPlantCost(CorrectedTotals):
    """Sums USD cost per plant and hour. FX rates are reloaded from ``source`` every hour."""

    columns = (
        *BASIC_COLUMNS,
        EVENT_DATE,
        "txn_qty",
        ACTUAL_PRICE.amount,
        ACTUAL_PRICE.currency,
    )
    group = ("plant", "hour_start")
    figures = ("unpriced", "cost_usd")
    restart_after = timedelta(hours=1)

    def __init__(self, spark: SparkSession, target: str, source: Source):
        super().__init__(spark, target)
        self._rates = cache_with_ttl(
            lambda: build_rate_lookup_from_quotes(
                open_sources(spark, source)["fx_rates"]
            ),
            self.restart_after,
        )

    def measure(self, messages: DataFrame) -> DataFrame:
        return with_actual_cost(messages, self._rates()).withColumns(
            {
                "counts": isnotnull(VERSION_TIME),
                "plant": effective_plant(),
                "hour_start": period_start(VERSION_TIME, timedelta(hours=1)),
                "unpriced": isnull(COST_USD).cast("int"),
                "cost_usd": zeroifnull(COST_USD),
            }
        )


class DailyWorkVariance(CorrectedTotals):
    """Sums current minus budgeted hours per plant and day for production that has a budget."""

    columns = (
        *BASIC_COLUMNS,
        EVENT_DATE,
        "receipt_date",
        "txn_qty",
        CURRENT_STANDARD,
        BUDGET_STANDARD,
    )
    group = ("plant", "day")
    figures = ("variance_hours",)

    def __init__(
        self, spark: SparkSession, target: str, cutover: date = BUDGET_CUTOVER
    ):
        super().__init__(spark, target)
        self._cutover = cutover

    def measure(self, messages: DataFrame) -> DataFrame:
        has_inputs = isnotnull("txn_qty") & isnotnull(CURRENT_STANDARD)
        return (
            with_standards_in_hours(with_typed_values(messages), self._cutover)
            .withColumn(
                "unit_variance", subtract_amounts(CURRENT_STANDARD, BUDGET_STANDARD)
            )
            .withColumns(
                {
                    "counts": rule_is(*PRODUCTION)
                    & has_inputs
                    & (col(BUDGET_STANDARD) != 0),
                    "plant": effective_plant(),
                    "day": col(EVENT_DATE),
                    "variance_hours": zeroifnull(
                        multiply_by_quantity("unit_variance", "txn_qty")
                    ),
                }
            )
        )
