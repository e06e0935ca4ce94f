"""Streaming deduplication and change tracking backed by Spark's keyed state.

A batch reads state only for its own keys, however long the stream has run. Rows are combined
map-side, so a skewed key sends only a few rows through the shuffle.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    from_json,
    lit,
    lpad,
    shiftright,
    struct,
    to_json,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Adjacent ids tend to arrive together, so one state entry per 256 ids avoids most update calls.
_RANGE_BITS = 8
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first occurs."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def _timestamp_sort_key(time: str) -> Column:
    """Encode a timestamp as a string that sorts chronologically, nulls first."""
    unsigned = unix_micros(time).bitwiseXOR(-(2**63))
    return coalesce(lpad(F.hex(unsigned), 16, "0"), lit("-"))


def track_latest_changes(
    stream: DataFrame, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Emit the new (``now``) and previous (``before``) value of each ``id`` with a new latest row.

    Rows are ordered by the ``order_by`` timestamps, and ties with the latest row are ignored.
    ``value_column`` is a nullable struct. ``before`` is also null for a new id.
    """

    def keep_latest_per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values("rank").drop_duplicates("key", keep="last")

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = {key: entry for key, *entry in state.get[0]} if state.exists else {}
        updates, default = {}, ("", None)
        for batch in batches:
            for key, rank, payload in zip(
                *(batch[name].tolist() for name in ("key", "rank", "text"))
            ):
                if rank > (updates.get(key) or stored.get(key, default))[0]:
                    updates[key] = rank, payload
        if updates:
            state.update(
                ([[key, *entry] for key, entry in (stored | updates).items()],)
            )
            pairs = [
                (payload, stored.get(key, default)[1])
                for key, (_, payload) in updates.items()
            ]
            yield pd.DataFrame(pairs, columns=["now", "before"])

    candidates = stream.select(
        shiftright(zeroifnull("id"), _RANGE_BITS).alias("range"),
        concat_ws("", "id").alias("key"),
        concat(*map(_timestamp_sort_key, order_by)).alias("rank"),
        to_json(struct(value_column), _TIMESTAMP_OPTIONS).alias("text"),
    )
    changes = (
        candidates.mapInPandas(
            lambda batches: map(keep_latest_per_key, batches), candidates.schema
        )
        .groupBy("range")
        .applyInPandasWithState(
            update_state,
            "now string, before string",
            "entries array<array<string>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    schema = stream.select(value_column).schema
    return changes.select(
        *(
            from_json(name, schema, _TIMESTAMP_OPTIONS)[value_column].alias(name)
            for name in changes.columns
        )
    )
