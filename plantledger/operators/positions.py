"""Filter rows by Parquet file position, so that selecting rows shuffles only a few columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_construct_agg, col, count, count_if, expr, lit

FILE, ROW = POSITION = ("_file", "_row")

_BLOCK = "bitmap_bucket_number(_row)"
_BIT = "bitmap_bit_position(_row)"
# A block is 32,768 rows of one file, and its bitmap takes 4 KB.
_MAX_BROADCAST_BLOCKS = 16_384


@dataclass(frozen=True)
class TableStats:
    """Row count, block count and min/max key of a stored table."""

    rows: int
    blocks: int
    bounds: tuple

    @property
    def has_few_blocks(self) -> bool:
        """Whether the position bitmaps for any subset of the rows are small enough to broadcast."""
        return self.blocks <= _MAX_BROADCAST_BLOCKS


def _digest(path_column: str) -> str:
    return f"xxhash64({path_column})"


def with_position(df: DataFrame) -> DataFrame:
    """Add a file path hash and a 1-based row number within the file.

    The input must be a Parquet scan with only filters or projections applied. The path is hashed
    because the full string would be larger than the keys in every sort and shuffle.
    """
    file_hash = _digest("_metadata.file_path")
    return df.selectExpr(
        "*", f"{file_hash} AS _file", "_metadata.row_index + 1 AS _row"
    )


def compute_table_stats(
    df: DataFrame, key: str | None = None, counted: Column | None = None
) -> TableStats:
    """Compute table statistics in a single scan, for reuse by all steps that plan by table size.

    Args:
        df: A Parquet scan with only filters or projections applied.
        key: Optional column to compute min/max bounds for.
        counted: Optional predicate limiting the row count. Blocks and bounds always cover all rows.
    """
    key_value = col(key) if key else lit(None).cast("bigint")
    row_count = count("*") if counted is None else count_if(counted)
    block_count = expr(f"size(collect_set({_BLOCK})) AS blocks")
    file_stats = (
        with_position(df.drop(*POSITION))
        .groupBy(col("_metadata.file_path").alias("path"))
        .agg(
            row_count.alias("rows"),
            block_count,
            F.min(key_value).alias("low"),
            F.max(key_value).alias("high"),
        )
    )
    return _aggregate_file_stats(file_stats)


def _aggregate_file_stats(file_stats: DataFrame) -> TableStats:
    """Aggregate per-file statistics, raising ``ValueError`` on a file path hash collision."""
    uniqueness_check = f"count(*) = size(collect_set({_digest('path')}))"
    totals = file_stats.selectExpr(
        uniqueness_check, "sum(rows)", "sum(blocks)", "min(low)", "max(high)"
    )
    has_unique_hashes, row_count, block_count, min_key, max_key = totals.first()
    if not has_unique_hashes:
        raise ValueError(
            "two files of the table have paths with the same digest; rename one"
        )
    return TableStats(row_count or 0, block_count or 0, (min_key, max_key))


def _join_positions(
    rows: DataFrame, positions: DataFrame, stats: TableStats, how: str
) -> DataFrame:
    bitmaps = positions.groupBy(
        col("_file").alias("_of"), expr(_BLOCK).alias("_block")
    ).agg(bitmap_construct_agg(expr(_BIT)).alias("_bitmap"))
    bitmaps = bitmaps.hint("broadcast" if stats.has_few_blocks else "shuffle_hash")
    bitmap_byte = (
        f"int(conv(hex(substring(_bitmap, int({_BIT} div 8) + 1, 1)), 16, 10))"
    )
    join_condition = f"_file = _of AND {_BLOCK} = _block AND getbit({bitmap_byte}, int({_BIT} % 8)) = 1"
    return rows.join(bitmaps, expr(join_condition), how)


def semi_join_positions(
    rows: DataFrame, positions: DataFrame, stats: TableStats | None = None
) -> DataFrame:
    """Return the rows whose position, as added by ``with_position``, appears in ``positions``.

    The semi join needs one bit per row, so it uses a broadcast for up to about 500 million rows.
    Beyond that it shuffles on keys that cannot be skewed. Pass ``stats`` for ``rows`` to save a scan.
    """
    return _join_positions(rows, positions, stats or compute_table_stats(rows), "semi")


def anti_join_positions(
    rows: DataFrame, positions: DataFrame, stats: TableStats
) -> DataFrame:
    """Return the rows that ``semi_join_positions`` excludes."""
    return _join_positions(rows, positions, stats, "anti")
