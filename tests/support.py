"""Helpers for building test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantledger.crosscheck import build_duckdb_sql
from plantledger.sources.schemas import (
    COST_USD,
    EVENT_DATE,
    LOAD_TIME,
    SCHEMAS,
    VERSION_TIME,
    WRITE_TIME,
)

APRIL, MAY, JUNE, JULY = (date(2025, month, 1) for month in (4, 5, 6, 7))


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def message(id: int, **values) -> dict:
    """Build an accepted production message for a distinct event; ``values`` overrides defaults."""
    return {
        "id": id,
        "object_storage_id": f"file-{id}",
        VERSION_TIME: utc(2025, 7, 1, 8),
        LOAD_TIME: utc(2025, 7, 1, 9),
        "status": "PROCESSED",
        "txn_rule_code": "80",
        "source_business_date": date(2025, 7, 1),
        "business_event_effective_date": date(2025, 7, 1),
        "plant": "P1",
        "part_base_num": "B1",
        "txn_qty": "1",
    } | values


def ledger_row(id: int, **values) -> dict:
    return {
        "id": id,
        VERSION_TIME: utc(2025, 5, 1),
        WRITE_TIME: utc(2025, 6, 1),
        "txn_rule_code": "80",
        "business_event_effective_date": date(2025, 5, 1),
        "plant": "P1",
        "part_num": "-B1-",
        "txn_qty": 1,
    } | values


def booking(id, rule="80", qty=1, *, day=MAY, usd=None, price=None, part="A", **others):
    amounts = {COST_USD: usd, "ep_cost_amt_usd": price}
    values = {
        name: Decimal(value) for name, value in amounts.items() if value is not None
    }
    values |= {"txn_rule_code": rule, "txn_qty": qty, "part_num": part, EVENT_DATE: day}
    return ledger_row(id, **values, **others)


def version(month):
    return {VERSION_TIME: month and utc(2025, month, 1)}


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the source table's schema, filling missing columns with null."""
    rows = list(rows)
    assert {column for row in rows for column in row} <= set(SCHEMAS[table_name].names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all source tables, leaving a table empty if no rows are given for it."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(output_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
        )
    return connection


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def nulls_first_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, 0 if value is None else value) for value in row
        )

    return sorted(rows, key=nulls_first_key)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row.values()) for row in collect_as_dicts(selected_df))


def _is_strictly_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    """Assert that ``df`` has the same rows as the query's SQL run in DuckDB, ignoring order."""
    actual = df.toArrow()
    expected = connect_duckdb(source_dir).sql(build_duckdb_sql(query)).to_arrow_table()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    # Sort by double columns last so that rounding differences do not determine row order.
    columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows, expected_rows = (
        sort_rows(zip(*(table[name].to_pylist() for name in columns)))
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_is_strictly_equal, left, right)
        ), f"{columns}\nSpark: {left}\nSQL:   {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"Spark: {len(actual_rows)} rows, SQL: {len(expected_rows)}"
