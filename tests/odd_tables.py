"""Generate small source tables with duplicate keys and occasional null or dirty values.

All values, including the corrupted text, are synthetic.
"""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from plantledger.rules.codes import ACCEPTED_RULES
from plantledger.sources import schemas
from plantledger.sources.schemas import DELIVERY_KEY, LOAD_TIME, SCHEMAS, WRITE_TIME
from tests.support import utc, write_tables

_PLANTS = ["P1", "P1", "P2", "P3"]
_DEPARTMENTS = ["7", "0007", "-5", "X7", "12345"]
_CURRENCIES = ["USD", "EUR", "EUR", "eur", "MXN"]
_TAGS = [f"T{number}" for number in range(60)]
_DATES = [
    date(2024, 12, 31),
    *(date(2025, month, 23) for month in (1, 2, 3, 5, 7, 8, 8, 9)),
]
_SNAPSHOT_DATES = [
    date(2025, 2, 1),
    date(2025, 8, 1),
    date(2025, 9, 1),
    date(2025, 9, 1),
]
_DATE_STRINGS = ["2025-8-3", "2025-01-20", "2025-02-30", "0000-01-01", "2025", "soon"]
_DECIMAL_STRINGS = ["12.5", "0", ".75", "1.5E1", "-3", "1.2345678905", "1,5", "NaN"]
_PART_VALUES = (["A", "A", "NULL"], ["B1", "B1", "B2"], ["S"], ["", "K"])
_TIMESTAMPS = [
    utc(2025, month, 20) + timedelta(minutes=minutes)
    for month in (5, 7, 8)
    for minutes in (0, 5, 30, 61, 360, 14 * 24 * 60, 14 * 24 * 60 + 1)
]

# Candidate string values, keyed by the group of columns that samples from them.
_STRING_VALUES = {
    ("status",): ["PROCESSED"] * 12 + ["NEW", "ERROR", "CANCELLED", "processed"],
    ("txn_rule_code",): [*ACCEPTED_RULES, *["64", "74", "80", "51"] * 4, "99"],
    ("object_storage_id",): [f"file-{number}" for number in range(3)],
    ("plant", "gsdb", "gsdb_site_code", "cd_plant", "cd_supplr_site"): _PLANTS,
    ("gsdb_shipped_from_code",): [*_PLANTS, "S1"],
    (
        "cmms_dept_code",
        "scrap_dept_cmms",
        "department_cmms",
        "crib_dept_cpars",
    ): _DEPARTMENTS,
    ("cd_currency", *(price.currency for price in schemas.PRICES)): _CURRENCIES,
    ("cd_sp_country_code",): ["DE", "de", "MX", "ZZ"],
    ("lift_tag_cnum", "original_lift_tag_cnum"): _TAGS + [""] * 60,
    ("part_num",): ["A-B1-S", "A-B1-S", "A-B2-S", "-B2-", "C-B3-", "--"],
    ("quality_reject_code",): ["", "", "", "Q1"],
    ("universal_id",): ["42", "+042", "-1", "12345678901", "U1"],
    ("txn_timestamp_cdate",): [
        "2025-07-01-08.30.00.123456789",
        "2025-07-01-24.00.00",
        "2025-2-3",
    ],
    ("shipment_date", "s4_posting_date", *schemas.DATE_FIELDS): _DATE_STRINGS,
    schemas.INTEGER_FIELDS: [
        "5",
        "5",
        "007",
        "-2",
        "+3",
        "0",
        "12.000",
        "1e2",
        "9" * 20,
    ],
    tuple(price.amount for price in schemas.PRICES): _DECIMAL_STRINGS,
    (
        "pc_us_ratio",
        schemas.CURRENT_STANDARD,
        schemas.BUDGET_STANDARD,
    ): _DECIMAL_STRINGS,
    **dict(
        zip(
            zip(
                schemas.PART_FIELDS,
                schemas.REF_PART_FIELDS,
                schemas.ANALYST_PART_FIELDS,
            ),
            _PART_VALUES,
        )
    ),
}
_VALUES_BY_COLUMN = {
    "audit_create_date": _SNAPSHOT_DATES,
    "df_row_created_date": _SNAPSHOT_DATES,
    "effective_out_date": [*_DATES, *[date(9999, 12, 31)] * 4],
    LOAD_TIME: [
        utc(2025, month, 1, hour) for month in (6, 7, 8, 9, 10) for hour in (0, 23)
    ],
    WRITE_TIME: [utc(2025, 5, 1), utc(2025, 6, 1)],
}
_VALUES_BY_TYPE = {
    "bigint": [0, 5, 5, 5, -3, 40],
    "decimal(38,9)": [
        Decimal(text) for text in ("0", "2.5", "2.5", "-1.000000001", "9000.125")
    ],
    "date": _DATES,
    "timestamp": _TIMESTAMPS,
}
_NON_NULL_COLUMNS = (LOAD_TIME, WRITE_TIME)
_ROW_COUNTS = {
    "txn_messages": 900,
    "txn_ledger": 700,
    "part_master": 150,
    "plant_master": 20,
}


def _random_string(rng: Random, column: str) -> str:
    text = rng.choice(
        next(
            (v for columns, v in _STRING_VALUES.items() if column in columns),
            ["a", "b"],
        )
    )
    dirty_variants = [
        f" {text}\t",
        f"\N{NO-BREAK SPACE}{text}",
        f"{text}\0",
        f"{text} \0",
        "\0",
        " ",
        "",
    ]
    return rng.choice(dirty_variants) if rng.random() < 0.12 else text


def _random_value(rng: Random, column: str, data_type: str):
    if column == "id":
        return 1 if rng.random() < 1 / 3 else rng.randrange(400)
    if column not in _NON_NULL_COLUMNS and rng.random() < 0.06:
        return None
    if data_type == "string":
        return _random_string(rng, column)
    return rng.choice(_VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[data_type])


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all source tables, skewed so that a third of messages and ledger rows share one ID."""
    rng, tables = Random(seed), {}
    for table, schema in SCHEMAS.items():
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        rows = [
            {
                name: _random_value(rng, name, data_type)
                for name, data_type in column_types.items()
            }
            for _ in range(_ROW_COUNTS.get(table, 40))
        ]
        if table == "txn_messages":
            rows = list(
                {
                    tuple(row[name] for name in DELIVERY_KEY): row for row in rows
                }.values()
            )
        tables[table] = rows + rng.choices(rows, k=len(rows) // 8)
    countries = (("DE", "DEU"), ("MX", "MEX"))
    tables["iso_country"] = [
        dict(zip(SCHEMAS["iso_country"].names, pair)) for pair in countries
    ]
    return write_tables(output_dir, **tables)
