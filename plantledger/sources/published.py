"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder under ``data/``. It becomes visible when a numbered manifest of the
table's folders is committed under ``versions/``. Nothing is overwritten, so failed writes do not
affect readers and earlier versions stay readable. A table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantledger.session import default_settings, parquet_codec
from plantledger.sources.files import Location

Properties = Mapping[str, Any]

# SQL expression for the source folder of a row read directly from a table, in the format used by
# ``TableVersion.paths``.
ROW_FOLDER_SQL = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)

# Allowing more concurrent writers than a task needs avoids sorting its rows by output partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. ``paths`` are folders relative to the data folder."""

    number: int
    paths: Sequence[str]
    schema: StructType
    properties: Properties


class VersionedTable:
    """A folder-based table in which each replace or append commits a new version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._data = f"{folder}/data"
        self._versions = Location(spark, f"{folder}/versions")

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""

        def is_missing(number: int) -> bool:
            return not self._listing(number).exists()

        # Streaming commits a version per batch, so there are soon too many to list. Version
        # numbers are contiguous, which allows an exponential search instead.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self.version(number) if number else None

    def current(self) -> TableVersion:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing is published in {self._versions.path}")
        return version

    def version(self, number: int) -> TableVersion:
        manifest = json.loads(self._listing(number).read_text())
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(number, manifest["paths"], schema, manifest["properties"])

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        version = version or self.current()
        return self.read_folders(version.paths, version.schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._data}/{f}" for f in folders)
        )

    def as_sql(self, folders: Sequence[str]) -> str:
        """Return a SQL relation over the folders, for use in a FROM clause."""
        return f"parquet.`{Location(self._spark, self._data).qualified()}/{{{','.join(folders)}}}`"

    @staticmethod
    def new_folder(prefix: str) -> str:
        return f"{prefix}-{uuid4().hex}"

    def write_folder(self, rows: DataFrame, folder: str) -> str:
        rows.write.parquet(
            f"{self._data}/{folder}", compression=parquet_codec(self._spark)
        )
        return folder

    def write(self, rows: DataFrame, prefix: str = "rows") -> str:
        """Write to a new folder named with ``prefix``. Readers cannot see it until committed."""
        return self.write_folder(rows, self.new_folder(prefix))

    def adopt(self, source: Location, prefix: str = "rows") -> str:
        """Move an existing folder into the table's data folder without committing it."""
        folder = self.new_folder(prefix)
        data_root = Location(self._spark, self._data)
        data_root.make_folder()
        source.move_to(data_root / folder)
        return folder

    def commit(
        self,
        previous: TableVersion | None,
        paths: Sequence[str],
        schema: StructType,
        properties: Properties | None = None,
    ) -> TableVersion:
        """Commit ``paths`` as the version after ``previous``.

        Raises FileExistsError if another writer has already committed that version.
        """
        version = TableVersion(
            previous.number + 1 if previous else 1, paths, schema, properties or {}
        )
        manifest = {
            "paths": paths,
            "schema": schema.jsonValue(),
            "properties": version.properties,
        }
        self._listing(version.number).create_text(json.dumps(manifest))
        return version

    def publish(
        self, rows: DataFrame, properties: Properties | None = None
    ) -> TableVersion:
        """Commit a new version that replaces the table's rows."""
        return self.commit(self.latest(), [self.write(rows)], rows.schema, properties)

    def append_folder(
        self, folder: str, schema: StructType, properties: Properties | None = None
    ) -> TableVersion:
        """Commit a new version with a folder from ``write`` or ``adopt`` appended to its paths."""
        previous = self.latest()
        paths = [*(previous.paths if previous else ()), folder]
        return self.commit(previous, paths, schema, properties)

    def read_appended(self) -> DataFrame:
        """Read the most recently appended rows."""
        version = self.current()
        return self.read_folders(version.paths[-1:], version.schema)

    def superseded(self, keep_versions: int) -> list[str]:
        """List folders used only by versions before the last ``keep_versions``, for cleanup."""
        latest = self.latest()
        version_paths = [
            self.version(n).paths for n in range(latest.number if latest else 0, 0, -1)
        ]
        retained_paths = set().union(*version_paths[: max(keep_versions, 1)])
        return [
            f"{self._data}/{folder}"
            for folder in sorted(set().union(*version_paths) - retained_paths)
        ]

    def _listing(self, number: int) -> Location:
        return self._versions / f"{number:010d}.json"


@contextmanager
def written_apart(
    rows: DataFrame, flag: str, near: str
) -> Iterator[tuple[Location, Location]]:
    """Write ``rows`` in one pass, partitioned by the boolean ``flag`` column.

    Yields the temporary true and false partition folders, ready for ``VersionedTable.adopt``.
    """
    temp_folder = Location(rows.sparkSession, f"{near}/_apart-{uuid4().hex}")
    true_partition = temp_folder / f"{flag}=true"
    false_partition = temp_folder / f"{flag}=false"
    try:
        with default_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            rows.write.parquet(temp_folder.path, partitionBy=flag)
        true_partition.make_folder()
        false_partition.make_folder()
        yield true_partition, false_partition
    finally:
        temp_folder.remove()


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the table at ``folder`` with ``rows`` and read back the published version."""
    table = VersionedTable(rows.sparkSession, folder)
    return table.read(table.publish(rows))
