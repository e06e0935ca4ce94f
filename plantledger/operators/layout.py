"""Range clustering for data skipping, and column packing for cheaper shuffles of wide rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)

from plantledger.session import shuffle_partitions

_PACKED = "_packed"
_SEPARATOR, _NULL_MARK = "chr(31)", "chr(30)"
_MIN_RANGE_ROWS = 50_000
_MAX_RANGE_ROWS = 1_000_000
_SAMPLES_PER_RANGE = 100


def cluster_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows so that each file covers one key range.

    The input partition ID breaks ties. This spreads a hot key over several files and stays
    deterministic when a task is retried.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys)
    )


def cluster_by_reference(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    num_rows: int | None = None,
) -> DataFrame:
    """Cluster like ``cluster_by_range`` without recomputing an expensive ``df`` to sample its keys.

    Range boundaries are sampled from the keys of ``reference_df``, which has a similar key
    distribution. It affects partition sizes, never the result. The ``tie_breaker`` column spreads
    hot keys. Pass the reference's row count as ``num_rows`` to save a scan.
    """
    key = struct(*keys, tie_breaker)
    num_rows = reference_df.count() if num_rows is None else num_rows
    num_ranges = min(shuffle_partitions(df.sparkSession), num_rows // _MIN_RANGE_ROWS)
    num_ranges = max(num_ranges, num_rows // _MAX_RANGE_ROWS + 1)
    range_id = lit(0)
    if num_ranges > 1:
        reference_df = reference_df.select(*keys, tie_breaker).sample(
            num_ranges * _SAMPLES_PER_RANGE / num_rows, seed=0
        )
        sample = sorted(
            reference_df.collect(), key=lambda row: [(v is not None, v) for v in row]
        )
        boundaries = [
            struct(
                *(
                    lit(row[name]).cast(dtype).alias(name)
                    for name, dtype in reference_df.dtypes
                )
            )
            for row in (
                sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)
            )
        ]

        def advance_binary_search(index: Column, step: Column) -> Column:
            reaches_boundary = get(array(*boundaries), index + step - 1) <= key
            return when(reaches_boundary, index + step).otherwise(index)

        step_sizes = [
            1 << power for power in reversed(range(len(boundaries).bit_length()))
        ]
        range_id = aggregate(lit(step_sizes), range_id, advance_binary_search)
    partitioned_df = (
        df.withColumn("_range", range_id)
        .drop(tie_breaker)
        .repartitionById(num_ranges, "_range")
    )
    return partitioned_df.drop("_range").sortWithinPartitions(*keys)


def nest_columns(df: DataFrame, name: str, columns: Collection[str]) -> DataFrame:
    """Move any of ``columns`` present in ``df`` into a struct, which is copied as one block.

    All fields should be read downstream, or Spark splits the struct again to prune unused ones.
    """
    nested_cols = [column for column in df.columns if column in columns]
    top_level_cols = [column for column in df.columns if column not in columns]
    return df.selectExpr(*top_level_cols, f"struct({', '.join(nested_cols)}) AS {name}")


def pack_columns(df: DataFrame, keep_cols: Collection[str]) -> DataFrame:
    """Pack all columns except ``keep_cols`` into a struct that later steps copy as raw bytes.

    Window operators do not support whole-stage codegen and would copy wide rows field by field.
    String columns are concatenated because short strings have a high per-value shuffle overhead.
    """
    top_level_cols = [name for name in df.columns if name in keep_cols]
    string_cols = [
        name for name, dtype in df.dtypes if name not in keep_cols and dtype == "string"
    ]
    other_cols = [
        name for name in df.columns if name not in keep_cols and name not in string_cols
    ]
    packed = struct(*other_cols, encode_strings(string_cols).alias("_texts"))
    return df.select(
        *top_level_cols, packed.alias(_PACKED, metadata={"texts": string_cols})
    )


def unpack_columns(df: DataFrame) -> DataFrame:
    """Restore the columns packed by ``pack_columns``, if any."""
    if _PACKED not in df.columns:
        return df
    field = df.schema[_PACKED]
    top_level_cols = [name for name in df.columns if name != _PACKED]
    other_cols = field.dataType.names[:-1]
    string_exprs = (
        f"get(_texts, {i}) AS {name}" for i, name in enumerate(field.metadata["texts"])
    )
    return df.select(
        *top_level_cols,
        *(f"{_PACKED}.{name}" for name in other_cols),
        decode_strings(f"{_PACKED}._texts").alias("_texts"),
    ).selectExpr(*top_level_cols, *other_cols, *string_exprs)


def encode_strings(columns: Sequence[str]) -> Column:
    """Encode string columns as one delimited value, or as separate elements if that is lossy."""
    if not columns:
        return array().cast("array<string>")
    column_list = ", ".join(columns)
    coalesced = ", ".join(f"coalesce({name}, {_NULL_MARK})" for name in columns)
    joined = f"concat_ws({_SEPARATOR}, {coalesced})"
    separator_count = (
        f"octet_length({joined}) - octet_length(replace({joined}, {_SEPARATOR}))"
    )
    is_lossless = (
        f"{separator_count} = {len(columns) - 1} AND is_valid_utf8({joined})"
        f" AND ({_NULL_MARK} IN ({column_list})) IS NOT TRUE"
    )
    return expr(f"if({is_lossless}, array({joined}), array({column_list}, NULL))")


def decode_strings(encoded: str) -> Column:
    """Decode ``encode_strings`` output to an array. Only the delimited form has one element."""
    parts = f"split({encoded}[0], {_SEPARATOR})"
    decoded = f"transform({parts}, piece -> if(piece = {_NULL_MARK}, NULL, piece))"
    return expr(
        f"if(size({encoded}) = 1, {decoded}, slice({encoded}, 1, size({encoded}) - 1))"
    )
