"""Reference SQL implementations of the queries, used to validate the Spark code with DuckDB.

Each query's reference SQL is in ``sql/<query>.sql`` in its package. It is written for clarity,
not scale, and expects the source tables as views. It may use the shared CTEs in this directory
and apply the macros below to a plain column name or to ``COLUMNS(*)``.
"""

import re
from pathlib import Path

_MODULE_DIR = Path(__file__).parent
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def _trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _if_matches_sql(column: str, pattern: str, value_sql: str) -> str:
    return f"(CASE WHEN regexp_full_match({_trim_sql(column)}, '{pattern}') THEN {value_sql} END)"


def _parse_integer_sql(column: str) -> str:
    return _if_matches_sql(
        column, r"[+-]?\d+", f"TRY_CAST({_trim_sql(column)} AS BIGINT)"
    )


def _parse_decimal_sql(column: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return _if_matches_sql(
        column, pattern, f"TRY_CAST({_trim_sql(column)} AS DECIMAL(38, 9))"
    )


def _parse_date_sql(column: str) -> str:
    trimmed = _trim_sql(column)
    date_sql = (
        f"CASE WHEN {trimmed} NOT LIKE '0000%' THEN TRY_CAST({trimmed} AS DATE) END"
    )
    return _if_matches_sql(column, r"\d{4}-\d\d?-\d\d?", date_sql)


def _parse_timestamp_sql(column: str) -> str:
    trimmed = _trim_sql(column)
    seconds_sql = f"try_strptime(left({trimmed}, 19), '%Y-%m-%d-%H.%M.%S')"
    micros_sql = (
        f"to_microseconds(TRY_CAST(rpad(substr({trimmed}, 21), 6, '0') AS BIGINT))"
    )
    timestamp_sql = f"CASE WHEN {trimmed} NOT LIKE '0000%' THEN timezone('UTC', {seconds_sql} + {micros_sql}) END"
    return _if_matches_sql(column, r"\d{4}(-\d\d){3}(\.\d\d){2}(\.\d+)?", timestamp_sql)


def _zero_pad_sql(column: str) -> str:
    trimmed = _trim_sql(column)
    needs_padding = (
        f"{_parse_integer_sql(column)} IS NOT NULL AND length({trimmed}) < 4"
    )
    return (
        f"(CASE WHEN {needs_padding} THEN lpad({trimmed}, 4, '0') ELSE {trimmed} END)"
    )


_SQL_MACROS = {
    "trimmed": _trim_sql,
    "cleaned": lambda column: f"nullif(replace({_trim_sql(column)}, chr(0), ''), '')",
    "tidied": lambda column: f"if(replace({column}, chr(0), '') = '', NULL, {_trim_sql(column)})",
    "padded": _zero_pad_sql,
    "as_integer": _parse_integer_sql,
    "as_decimal": _parse_decimal_sql,
    "as_date": _parse_date_sql,
    "as_timestamp": _parse_timestamp_sql,
    "utc_day": lambda column: f"CAST(timezone('UTC', {column}) AS DATE)",
    "month_of": lambda column: f"CAST(date_trunc('month', {column}) AS DATE)",
}
_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+|COLUMNS\(\*\))\)"
)
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_MODULE_DIR.parent.glob("*/sql/*.sql"))}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    return list(_find_sql_files())


def build_duckdb_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path for path in _MODULE_DIR.glob("*.sql")
    } | _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = sql_files[name].read_text()
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = _MACRO_CALL_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]](match[2]), sql
        )

    add_cte(query_name)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {query_name}"
