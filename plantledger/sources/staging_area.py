"""Per-run staging tables with expiration timestamps."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from plantledger.sources.files import Location
from plantledger.sources.published import VersionedTable
from plantledger.sources.scratch import materialize

_LISTING_SCHEMA = (
    "name string, stage string, run_suffix string, expires_at string, row_count bigint"
)


@dataclass(frozen=True)
class StagedTable:
    """Metadata for a committed staging table."""

    stage: str
    run_suffix: str
    expires_at: datetime
    folder: str


class StagingArea:
    """A folder of tables named ``<stage>_<run suffix>``.

    An instance removes only the tables it created. ``expired`` also lists tables left by other
    processes; cleaning those up is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark, folder)
        self._created: set[str] = set()

    def has(self, stage: str, run_suffix: str) -> bool:
        """Return whether the run has committed this table."""
        return self._table(stage, run_suffix).latest() is not None

    def read(self, stage: str, run_suffix: str) -> DataFrame:
        return self._table(stage, run_suffix).read()

    def write(
        self, rows: DataFrame, stage: str, run_suffix: str, expires_at: datetime
    ) -> None:
        """Write a run's staging table. Raises FileExistsError if it is already committed."""
        folder = self._folder(stage, run_suffix)
        if self.has(stage, run_suffix):
            raise FileExistsError(folder.path)
        if not folder.exists():
            self._created.add(folder.path)
        metadata = {
            "stage": stage,
            "run_suffix": run_suffix,
            "expires_at": expires_at.isoformat(),
        }
        self._table(stage, run_suffix).publish(rows, properties=metadata)

    def tables(self) -> list[StagedTable]:
        """List the committed staging tables currently in storage."""
        staged_tables = []
        for name in self._root.children():
            folder = (self._root / name).path
            version = VersionedTable(self._spark, folder).latest()
            if version and "expires_at" in version.properties:
                stage = version.properties["stage"]
                suffix = version.properties["run_suffix"]
                expires_at = datetime.fromisoformat(version.properties["expires_at"])
                staged_tables.append(StagedTable(stage, suffix, expires_at, folder))
        return staged_tables

    def expired(self, now: datetime) -> list[StagedTable]:
        return [table for table in self.tables() if table.expires_at <= now]

    def remove_expired(self, now: datetime) -> None:
        """Remove the expired tables that this instance created."""
        for folder in sorted(self._created):
            version = VersionedTable(self._spark, folder).latest()
            if (
                version
                and datetime.fromisoformat(version.properties["expires_at"]) <= now
            ):
                Location(self._spark, folder).remove()
                self._created.remove(folder)

    def sweep(self, now: datetime) -> DataFrame:
        """Run ``remove_expired`` and report whether each table was kept or removed."""
        summary_dfs = [self._spark.createDataFrame([], _LISTING_SCHEMA).limit(0)]
        for name in self._root.children():
            table = VersionedTable(self._spark, (self._root / name).path)
            if version := table.latest():
                metadata = {"name": name, "stage": name, **version.properties}
                metadata_columns = (
                    lit(metadata.get(column)) for column in summary_dfs[0].columns[:-1]
                )
                summary_dfs.append(
                    table.read(version).select(*metadata_columns, count("*"))
                )
        pre_cleanup_df = materialize(reduce(DataFrame.union, summary_dfs))
        self.remove_expired(now)
        is_retained = col("name").isin(self._root.children())
        return pre_cleanup_df.select(
            lit(now).alias("swept_at"),
            "stage",
            "run_suffix",
            col("expires_at").cast("timestamp"),
            "row_count",
            when(is_retained, "kept").otherwise("removed").alias("action"),
        )

    def _folder(self, stage: str, run_suffix: str) -> Location:
        return self._root / f"{stage}_{run_suffix}"

    def _table(self, stage: str, run_suffix: str) -> VersionedTable:
        return VersionedTable(self._spark, self._folder(stage, run_suffix).path)
