"""Source tables, each validated against its schema on first read."""

from pyspark.sql import Column, DataFrame, SparkSession

from plantledger.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A required column is missing or has the wrong data type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate the table and select its declared columns in schema order, dropping any extras."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
    columns = SCHEMAS[name].names
    return df if df.columns == columns else df.selectExpr(*columns)


class Sources:
    """Provides the jobs' input tables by name.

    A table is read from ``<folder>/<name>.parquet`` (a file or a directory) unless it is
    overridden, as in ``Sources(spark, folder, fx_rates=spark.table("treasury.rates"))``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._given = {
            name: conform_to_schema(df, name) for name, df in overrides.items()
        }
        self._read: dict[str, DataFrame] = {}

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> "Sources":
        """Create ``Sources`` from the source tables that exist in a catalog namespace."""
        existing = [
            name for name in SCHEMAS if spark.catalog.tableExists(f"{namespace}.{name}")
        ]
        return cls(
            spark, **{name: spark.table(f"{namespace}.{name}") for name in existing}
        )

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path_of(name)
        if path is None:
            return self._given[name]
        if name not in self._read:
            self._read[name] = conform_to_schema(self.spark.read.parquet(path), name)
        return self._read[name]

    def path_of(self, name: str) -> str | None:
        """Return the table's Parquet path, or None if it is not read from the source folder."""
        in_folder = (
            self._folder is not None and name in SCHEMAS and name not in self._given
        )
        return f"{self._folder}/{name}.parquet" if in_folder else None

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden."""
        sources = Sources(self.spark, self._folder, **(self._given | overrides))
        sources._read = self._read
        return sources

    def filtering(self, name: str, condition: Column) -> "Sources":
        """Return a copy with one table filtered. A file-backed table keeps its path."""
        filtered_df = self[name].filter(condition)
        if self.path_of(name) is None:
            return self.replacing(**{name: filtered_df})
        sources = self.replacing()
        sources._read = self._read | {name: filtered_df}
        return sources


Source = str | Sources


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Wrap a folder path in ``Sources``, or return an existing instance unchanged."""
    return source if isinstance(source, Sources) else Sources(spark, str(source))


def read_messages(spark: SparkSession, source: Source) -> DataFrame:
    return open_sources(spark, source)["txn_messages"]


def read_ledger(spark: SparkSession, source: Source) -> DataFrame:
    return open_sources(spark, source)["txn_ledger"]
