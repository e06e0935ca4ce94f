"""Derive join keys, normalized codes and typed values from raw message strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_multiply, when

from plantledger.functions.parsing import (
    read_date,
    read_decimal,
    read_integer,
    read_timestamp,
)
from plantledger.functions.text import (
    cleaned,
    join_with_hyphens,
    is_populated,
    padded_department,
    tidied,
    trimmed,
)
from plantledger.rules.codes import RETURN, SHIPMENT, rule_is
from plantledger.sources.schemas import (
    BUDGET_STANDARD,
    CURRENT_STANDARD,
    DATE_FIELDS,
    INTEGER_FIELDS,
    PART_FIELDS,
    PRICES,
    REF_PART_FIELDS,
)

PART_KEYS = tuple(f"{field}_clean" for field in PART_FIELDS)
PLANT_KEY = "effective_plant_key"
DEPARTMENT_KEY = "effective_dept_key"
WORK_CENTER_KEY = "work_center_num_clean"
JOIN_KEYS = (*PART_KEYS, PLANT_KEY, DEPARTMENT_KEY, WORK_CENTER_KEY)

# The part number of a row whose part fields are all missing.
EMPTY_PART_NUM = "--"

# Parser for each message column that must be converted from a string.
FIELD_PARSERS = {
    **dict.fromkeys(INTEGER_FIELDS, read_integer),
    **dict.fromkeys([price.amount for price in PRICES], read_decimal),
    **dict.fromkeys([CURRENT_STANDARD, BUDGET_STANDARD], read_decimal),
    **dict.fromkeys(DATE_FIELDS, read_date),
    "txn_timestamp_cdate": read_timestamp,
}


def effective_plant() -> Column:
    """Return the plant a message is booked to. Inter-plant shipments are booked to the sender."""
    return when(rule_is(SHIPMENT), tidied("gsdb_shipped_from_code")).otherwise(
        trimmed("plant")
    )


def counterparty_site() -> Column:
    """Return the counterparty site: the receiver for shipments, otherwise the sender."""
    return when(rule_is(SHIPMENT), trimmed("plant")).otherwise(
        tidied("gsdb_shipped_from_code")
    )


def effective_department() -> Column:
    return when(is_populated("cmms_dept_code"), padded_department("cmms_dept_code"))


def signed_quantity() -> Column:
    """Return the message's quantity, negated for supplier returns."""
    return try_multiply(read_integer("txn_qty"), when(rule_is(RETURN), -1).otherwise(1))


def with_join_keys(messages: DataFrame) -> DataFrame:
    """Add the master data join keys as columns so they are computed only once."""
    return messages.withColumns(
        {
            **{
                key: cleaned(field)
                for key, field in zip(PART_KEYS, PART_FIELDS, strict=True)
            },
            PLANT_KEY: effective_plant(),
            DEPARTMENT_KEY: effective_department(),
            WORK_CENTER_KEY: tidied("work_center_num"),
        }
    )


def with_normalized_codes(keyed_df: DataFrame) -> DataFrame:
    """Normalize site, department, work center and part codes to the ledger's format."""
    return keyed_df.withColumns(
        {
            "plant": col(PLANT_KEY),
            "gsdb_shipped_from_code": counterparty_site(),
            "cmms_dept_code": col(DEPARTMENT_KEY),
            "work_center_num": col(WORK_CENTER_KEY),
            **{
                field: col(key)
                for key, field in zip(PART_KEYS, PART_FIELDS, strict=True)
            },
            **{field: tidied(field) for field in REF_PART_FIELDS},
            "part_num": join_with_hyphens(*PART_KEYS[:3]),
        }
    )


def with_typed_values(messages: DataFrame) -> DataFrame:
    """Parse the numeric, date and timestamp columns that arrive as strings."""
    parsed_columns = {
        name: FIELD_PARSERS[name](name)
        for name in messages.columns
        if name in FIELD_PARSERS
    }
    return messages.withColumns(parsed_columns | {"txn_qty": signed_quantity()})
