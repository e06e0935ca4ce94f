"""Diff the stored ledger against a rebuilt one to show what a reload would change or lose."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    equal_null,
    get,
    inline,
    isnull,
    lit,
    when,
    zip_with,
)
from pyspark.sql.types import TimestampType

from plantledger.functions.columns import is_distinct_from, total
from plantledger.operators.joins import lookup
from plantledger.operators.layout import encode_strings, decode_strings
from plantledger.operators.positions import (
    POSITION,
    semi_join_positions,
    compute_table_stats,
    anti_join_positions,
    with_position,
)
from plantledger.sources.published import publish
from plantledger.sources.schemas import LEDGER_SCHEMA, VERSION_TIME, WRITE_TIME
from plantledger.sources.scratch import materialize

_COMPARED_COLUMNS = [
    name for name in LEDGER_SCHEMA.names if name not in ("id", WRITE_TIME)
]
_OUTCOME_COLUMNS = {
    "e": "equal_rows",
    "l": "lost_rows",
    "g": "gained_rows",
    "c": "changed_rows",
}


class _MatchSplit(NamedTuple):
    """A ledger's rows to join (``to_pair``) and its rows known to be unmatched (``alone``)."""

    to_pair: DataFrame
    alone: DataFrame


def _split_by_id_match(
    stored: DataFrame, rebuilt: DataFrame, in_files: bool
) -> tuple[_MatchSplit, _MatchSplit]:
    """Split both ledgers by id match, so that only matched rows are shuffled with all columns.

    Falls back to joining the full ledgers if rows cannot be selected by position without a shuffle.
    """
    stored_ids = materialize(stored.select("id").distinct())
    if in_files:
        table_stats = compute_table_stats(stored), compute_table_stats(rebuilt)
        if all(stats.has_few_blocks for stats in table_stats):
            old = with_position(stored)
            new = with_position(rebuilt)
            new_matches = materialize(
                lookup(new.select("id", *POSITION), stored_ids, ["id"], "semi")
            )
            old_matches = lookup(
                old.select("id", *POSITION), new_matches.select("id"), ["id"], "semi"
            )
            return tuple(
                _MatchSplit(
                    semi_join_positions(df, matches, stats),
                    anti_join_positions(df, matches, stats),
                )
                for df, matches, stats in zip(
                    (old, new), (old_matches, new_matches), table_stats, strict=True
                )
            )
    rebuilt_only = lookup(rebuilt, stored_ids, ["id"], "anti")
    return _MatchSplit(stored, stored.limit(0)), _MatchSplit(rebuilt, rebuilt_only)


def _to_comparable_text_sql(column: str) -> str:
    """Return SQL that casts a column to string, keeping distinct values distinct in any time zone."""
    if isinstance(LEDGER_SCHEMA[column].dataType, TimestampType):
        column = f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    return f"string({column})"


def _prepare_comparison_side(ledger: DataFrame, name: str) -> DataFrame:
    string_exprs = (
        f"{_to_comparable_text_sql(column)} AS {column}" for column in _COMPARED_COLUMNS
    )
    side = ledger.selectExpr(
        f"id AS {name}_id", f"{VERSION_TIME} AS {name}_time", *string_exprs
    )
    return side.select(
        f"{name}_id", f"{name}_time", encode_strings(_COMPARED_COLUMNS).alias(name)
    )


def _compared(pairs: DataFrame) -> DataFrame:
    """Compare each row pair, returning one outcome code per column and its ``differences``."""
    match_type = (
        when(isnull("rebuilt"), "stored_only")
        .when(equal_null("stored_time", "rebuilt_time"), "same_version")
        .otherwise("other_version")
    )

    def classify_change(before: Column, after: Column) -> Column:
        return (
            when(before.eqNullSafe(after), "e")
            .when(after.isNull(), "l")
            .when(before.isNull(), "g")
            .otherwise("c")
        )

    nulls = array_repeat(lit(None).cast("string"), len(_COMPARED_COLUMNS))
    cells = arrays_zip(
        lit(_COMPARED_COLUMNS).alias("column_name"), "stored_value", "rebuilt_value"
    )
    differences = F.filter(
        cells,
        lambda cell: is_distinct_from(cell["stored_value"], cell["rebuilt_value"]),
    )
    return pairs.select(
        col("stored_id").alias("id"),
        match_type.alias("pairing"),
        decode_strings("stored").alias("stored_value"),
        coalesce(decode_strings("rebuilt"), nulls).alias("rebuilt_value"),
    ).select(
        "id",
        "pairing",
        array_join(
            zip_with("stored_value", "rebuilt_value", classify_change), ""
        ).alias("outcomes"),
        when(col("pairing") == "same_version", differences).alias("differences"),
    )


def _compare_unmatched_rows(
    unmatched: DataFrame, match_type: str, code: str
) -> DataFrame:
    """Like ``_compared``, for unmatched rows: every non-null value gets the outcome ``code``."""
    outcomes_sql = ", ".join(
        f"if({column} IS NULL, 'e', '{code}')" for column in _COMPARED_COLUMNS
    )
    return unmatched.selectExpr(
        "id", f"'{match_type}' AS pairing", f"concat({outcomes_sql}) AS outcomes"
    )


def compare_with_rebuilt(
    stored: DataFrame, rebuilt: DataFrame, target: str, in_files: bool = False
) -> DataFrame:
    """Count equal, lost, gained and changed values per match type and column.

    Stored rows are joined to rebuilt rows on id. Values that differ within the same version are
    published to ``<target>/differences``, and ids found only in the stored ledger to
    ``<target>/lost_ids``.

    Set ``in_files`` when both ledgers are Parquet scans with at most filters or projections
    applied. Unmatched rows are then compared without a shuffle.
    """
    stored_split, rebuilt_split = _split_by_id_match(stored, rebuilt, in_files)
    # Force a sort-merge join: Spark estimates a packed row at a few bytes and would broadcast the ledger.
    rebuilt_side = _prepare_comparison_side(
        rebuilt_split.to_pair.dropna(subset=["id"]), "rebuilt"
    ).hint("merge")
    same_id = equal_null("stored_id", "rebuilt_id")
    joined = _compared(
        _prepare_comparison_side(stored_split.to_pair, "stored").join(
            rebuilt_side, same_id, "left"
        )
    )
    stored_only = _compare_unmatched_rows(stored_split.alone, "stored_only", "l")
    rebuilt_only = _compare_unmatched_rows(rebuilt_split.alone, "rebuilt_only", "g")
    comparison = materialize(
        joined.unionByName(stored_only.union(rebuilt_only), allowMissingColumns=True)
    )

    publish(comparison.select("id", inline("differences")), f"{target}/differences")
    publish(
        comparison.filter("pairing = 'stored_only'").select("id").distinct(),
        f"{target}/lost_ids",
    )

    outcome = col("outcome")
    # Outcome strings can be unique per row pair, so each task pre-aggregates by column instead.
    counts = (
        comparison.selectExpr(
            "id", "pairing", "posexplode(split(outcomes, '')) AS (place, outcome)"
        )
        .groupBy("pairing", "place", "outcome")
        .agg(count("*").alias("pairs"), F.min("id").alias("id"))
        .groupBy("pairing", "place")
        .agg(
            *(
                total("pairs", outcome == code).alias(name)
                for code, name in _OUTCOME_COLUMNS.items()
            ),
            F.min(when(outcome != "e", col("id"))).alias("first_id"),
        )
    )
    column_name = get(lit(_COMPARED_COLUMNS), "place").alias("column_name")
    return counts.select("pairing", column_name, *counts.columns[2:])
