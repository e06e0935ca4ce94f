"""A materialized cost summary, refreshed incrementally without rescanning the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plantledger.functions.columns import safe_divide, total
from plantledger.plans.ledger import SIGN
from plantledger.reports.cost import cost_per_unit
from plantledger.sources.published import VersionedTable

_GROUP = ("plant", "part_num", "month")
_SUMS = ("txn_rows", "unpriced_rows", "qty", "cost_usd")
_CHANGES = ("added_rows", "removed_rows")
_LEDGER_VERSION = "ledger_version"


class CostSummary:
    """``cost_per_unit`` for one ledger version, with row change counts from the last refresh."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder)

    def read(self) -> DataFrame:
        return self._table.read()

    def rebuild(self, ledger: DataFrame, version: int) -> None:
        """Recompute the summary from all rows of a ledger version."""
        zero_counts = dict.fromkeys(_CHANGES, lit(0).cast("bigint"))
        summary = cost_per_unit(ledger).withColumns(zero_counts)
        self._table.publish(summary, {_LEDGER_VERSION: version})

    def refresh(self, changes: DataFrame, since: int, version: int) -> None:
        """Apply the ``Ledger.changes`` between two versions. No-op if they are already applied."""
        applied_version = self._table.current().properties[_LEDGER_VERSION]
        if applied_version >= version:
            return
        if applied_version != since:
            raise ValueError(
                f"the summary is of version {applied_version}, not {since}"
            )

        existing = self.read().selectExpr(
            *_GROUP, *_SUMS, *(f"0L AS {name}" for name in _CHANGES)
        )
        added, removed = (
            cost_per_unit(changes.filter(col(SIGN) == sign)) for sign in (1, -1)
        )
        refreshed = (
            existing.union(added.selectExpr(*_GROUP, *_SUMS, "txn_rows", "0L"))
            .union(
                removed.selectExpr(
                    *_GROUP, *(f"-{name}" for name in _SUMS), "0L", "txn_rows"
                )
            )
            .groupBy(*_GROUP)
            .agg(*(total(name).alias(name) for name in (*_SUMS, *_CHANGES)))
            .filter("txn_rows > 0")
            .select(
                *_GROUP,
                *_SUMS,
                safe_divide("cost_usd", "qty").alias("cost_per_unit"),
                *_CHANGES,
            )
        )
        self._table.publish(refreshed, {_LEDGER_VERSION: version})
