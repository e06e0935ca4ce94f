"""Scratch folders and intermediate tables in the cluster's shared checkpoint folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from plantledger.sources.files import Location

_tracked_folders: ContextVar[list[Location]] = ContextVar("tracked_scratch")


def _scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a folder in the session's warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/plantledger-scratch"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{_scratch_root(spark)}/plantledger-{label}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Location:
    """Create a folder that is removed when the enclosing ``scratch_scope`` or application exits."""
    folder = Location(spark, new_folder(spark, "scratch"))
    folder.make_folder()
    folder.remove_at_exit()
    _tracked_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    This truncates the lineage in a way that survives executor loss and, unlike a checkpoint,
    gives downstream joins accurate size statistics.
    """
    folder = scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with the values of the given aggregate metrics."""
    materialized_df = materialize(rows)
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    return materialized_df, materialized_df.agg(*aggregates).first().asDict()


@contextmanager
def tracked_scratch() -> Iterator[list[Location]]:
    """Track the scratch folders created in this context, including by its concurrent jobs."""
    token = _tracked_folders.set([])
    try:
        yield _tracked_folders.get()
    finally:
        _tracked_folders.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created in this context."""
    with tracked_scratch() as created_folders:
        try:
            yield
        finally:
            for folder in created_folders:
                folder.remove()
