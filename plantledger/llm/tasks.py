"""Run vectorized code on size-bounded Arrow slices in Spark tasks and materialize the results."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantledger.session import default_settings
from plantledger.sources.scratch import materialize, tracked_scratch

# Output columns, in schema order.
Columns = Sequence[Any]

SLICE_BYTES = 2 << 20

_ROW_BYTES = 32
_LIBRARY_ROOT = str(Path(__file__).parents[2])
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, keeping the column name."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` with ``store``, then delete its intermediate tables."""
    with tracked_scratch() as scratch_dirs:
        rows = compute()
    result = store(rows)
    for scratch_dir in scratch_dirs:
        scratch_dir.remove()
    return result


def _prepare_workers(rows: DataFrame, schema: str) -> pa.Schema:
    """Add the library to the workers' PYTHONPATH, cap the batch size and return the Arrow schema.

    Arrow batches use off-heap memory, so the 64 MB default is lowered for the rest of the session
    unless a size is already configured.
    """
    spark = rows.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, _LIBRARY_ROOT]))
    # The system allocator lets Arrow and NumPy share freed memory and release it when a task ends.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).to_numpy().astype(np.int64) * 8 + _ROW_BYTES
    return pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_BYTES


def _iter_slices(
    batches: Iterable[pa.RecordBatch], by: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices, ending each slice at the row that reaches ``limit`` bytes."""
    pending, remaining_bytes = [], limit
    for batch in batches:
        offsets = np.concatenate([[0], np.cumsum(_sizes(batch[by]))])
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], limit
    if pending:
        yield pa.concat_batches(pending)


def scan_slices(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Pass each partition to ``func`` as slices holding about ``limit`` bytes of column ``by``."""
    arrow_schema = _prepare_workers(rows, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_slices(batches, by, limit)):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``scan_slices``, but apply ``func`` to each slice independently."""
    return scan_slices(rows, lambda slices: map(func, slices), schema, by, limit)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group sizes."""
    arrow_schema = _prepare_workers(rows, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup, skipping keys that are missing from either side."""
    arrow_schema = _prepare_workers(left, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not len(left_group) or not len(right_group):
            return arrow_schema.empty_table()
        return pa.table(_to_record_batch(func(left_group, right_group), arrow_schema))

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )
