"""Maintenance jobs for existing rows, which the upsert only updates when a newer message arrives.

Each job publishes the full corrected ledger under ``<target>/ledger`` and returns an audit report
of its changes. The input may be that ledger's current version, which stays readable. In that case
rows keep their origin, so a stream can continue to apply corrections to them.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from plantledger.functions.columns import any_of, is_distinct_from, total
from plantledger.operators.intervals import IntervalLookup
from plantledger.operators.joins import lookup
from plantledger.operators.layout import cluster_by_range
from plantledger.plans.ledger import REPORTING_ORDER, STORED, Ledger
from plantledger.rules.codes import event_month
from plantledger.rules.costing import with_costs, with_rates
from plantledger.rules.enrichment import deduplicate_plants
from plantledger.session import wide_row_settings
from plantledger.sources.published import VersionedTable, written_apart
from plantledger.sources.schemas import (
    COST_USD,
    LEDGER_SCHEMA,
    LOCAL_COST,
    PLANT_ATTRIBUTES,
    PLANT_COLUMNS,
    PRICES,
    VERSION_TIME,
    WRITE_TIME,
)
from plantledger.sources.scratch import materialize

_DEDUP_ORDER = (VERSION_TIME, WRITE_TIME, "txn_qty", COST_USD)
_USD_COLUMNS = (*(price.usd for price in PRICES), COST_USD)


def _target_ledger(df: DataFrame, target: str) -> Ledger:
    return Ledger(df.sparkSession, f"{target}/ledger")


def _publish_corrected(df: DataFrame, target: str) -> None:
    with wide_row_settings(df.sparkSession):
        _target_ledger(df, target).open_with(df)


def control_totals(ledger: DataFrame) -> DataFrame:
    """Return row and id counts, quantity and cost per plant and month, to reconcile a copy."""
    return ledger.groupBy("plant", event_month()).agg(
        count("*").alias("txn_rows"),
        count_distinct("id").alias("distinct_ids"),
        total("txn_qty").alias("qty"),
        total(COST_USD).alias("cost_usd"),
    )


def recluster(ledger: DataFrame, target: str) -> DataFrame:
    """Publish the rows unchanged, clustered by plant and part; return the copy's control totals.

    This also compacts the small files left by incremental loads and drops superseded rows,
    which readers otherwise have to filter out.
    """
    target_ledger = _target_ledger(ledger, target)
    clustered = cluster_by_range(target_ledger.with_origin(ledger), REPORTING_ORDER)
    return control_totals(target_ledger.open_with(clustered))


def _with_duplicate_flag(ledger: DataFrame) -> DataFrame:
    """Flag all but the latest row per id. File position breaks ties between exact duplicates."""
    positioned = ledger.withColumn(
        "_place", struct("_metadata.file_path", "_metadata.row_index")
    )
    latest_positions = materialize(
        positioned.groupBy("id")
        .agg(
            count("*").alias("rows"),
            F.max(struct(*_DEDUP_ORDER, "_place")).alias("best"),
        )
        .filter("rows > 1")
        .selectExpr("id", "best._place AS _survivor")
    )
    return lookup(positioned, latest_positions, ["id"]).selectExpr(
        *STORED.names, "coalesce(_place != _survivor, false) AS is_surplus"
    )


def repair_duplicates(ledger: DataFrame, target: str) -> DataFrame:
    """Keep the latest row per id and archive the duplicates in ``<target>/removed_rows``.

    The ledger must be read directly from Parquet files. Both tables are written in a single pass.
    """
    spark = ledger.sparkSession
    target_ledger = _target_ledger(ledger, target)
    archive = VersionedTable(spark, f"{target}/removed_rows")
    flagged = _with_duplicate_flag(target_ledger.with_origin(ledger))
    with wide_row_settings(spark), written_apart(flagged, "is_surplus", target) as (
        duplicates,
        retained,
    ):
        # Commit the archive first, so that no row is ever missing from both tables.
        archive.append_folder(archive.adopt(duplicates), LEDGER_SCHEMA)
        deduplicated = target_ledger.open_with_files(retained)

    archived = archive.read_appended()
    removed_totals = archived.groupBy("id").agg(
        count("*").alias("rows"), F.sum(COST_USD).alias("usd")
    )
    return lookup(deduplicated, removed_totals, ["id"]).select(
        "id",
        *_DEDUP_ORDER,
        coalesce("rows", lit(0)).alias("removed_rows"),
        coalesce("usd", lit(0)).alias("removed_usd"),
    )


def restate_rates(
    ledger: DataFrame, rates: IntervalLookup, target: str, written_at: datetime
) -> DataFrame:
    """Reprice every row with the given rates; return the new values of the rows that change."""
    ledger = _target_ledger(ledger, target).with_origin(ledger)
    old_values = struct(*_USD_COLUMNS, LOCAL_COST)
    repriced = with_costs(with_rates(ledger.withColumn("_stored", old_values), rates))
    is_changed = any_of(
        is_distinct_from(column, f"_stored.{column}") for column in _USD_COLUMNS
    )
    overrides = {
        LOCAL_COST: col(f"_stored.{LOCAL_COST}"),
        WRITE_TIME: when(is_changed, lit(written_at)).otherwise(col(WRITE_TIME)),
    }
    _publish_corrected(repriced.withColumns(overrides), target)

    old_cost = col(f"_stored.{COST_USD}").alias("old_extended_usd")
    return repriced.filter(is_changed).select("id", *_USD_COLUMNS, old_cost)


def refresh_hierarchy(
    ledger: DataFrame, plants: DataFrame, target: str, written_at: datetime
) -> DataFrame:
    """Update rows with current plant attributes; return the reassigned cost per attribute change.

    Rows whose plant is no longer in the hierarchy are left unchanged.
    """
    ledger = _target_ledger(ledger, target).with_origin(ledger)
    current_plants = deduplicate_plants(plants).select(
        "gsdb", struct(*PLANT_ATTRIBUTES).alias("_new")
    )
    new_values = {
        column: col(f"_new.{attribute}") for attribute, column in PLANT_COLUMNS.items()
    }
    is_changed = isnotnull("_new") & any_of(
        is_distinct_from(*pair) for pair in new_values.items()
    )
    joined = lookup(ledger, current_plants, {"gsdb": "plant"}).withColumn(
        "_changes", is_changed
    )
    updates = {
        column: when(col("_changes"), value).otherwise(col(column))
        for column, value in (new_values | {WRITE_TIME: lit(written_at)}).items()
    }
    _publish_corrected(joined.withColumns(updates), target)

    comparisons = [
        struct(
            lit(attribute).alias("attribute"),
            col(column).alias("old_value"),
            new_values[column].alias("new_value"),
        )
        for attribute, column in PLANT_COLUMNS.items()
    ]
    return (
        joined.filter("_changes")
        .groupBy("plant", "_new", *PLANT_COLUMNS.values())
        .agg(count("*").alias("txn_rows"), total(COST_USD).alias("cost_usd"))
        .select("plant", inline(array(*comparisons)), "txn_rows", "cost_usd")
        .filter(is_distinct_from("old_value", "new_value"))
        .groupBy("plant", "attribute", "old_value", "new_value")
        .agg(F.sum("txn_rows").alias("txn_rows"), F.sum("cost_usd").alias("cost_usd"))
    )
