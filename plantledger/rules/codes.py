"""Transaction rule codes and column expressions shared by messages and ledger rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, trunc

from plantledger.functions.text import cleaned, trimmed, trimmed_sql
from plantledger.sources.schemas import EVENT_DATE

# Rule codes accepted into the ledger, by transaction type.
RETURN = "34"
CYCLE_COUNT = "50"
SCRAP = ("51", "51E")
ADJUSTMENT = "58"
SHIPMENT = "64"
SHIPMENT_CORRECTION = "64C"
RECEIPT = "74"
MAIN_PRODUCTION = "80"
PRODUCTION = (MAIN_PRODUCTION, "80E", "80U", "80V", "80W")
PRICE_CHANGE = ("CE", "PC")

ACCEPTED_RULES = (
    RETURN,
    CYCLE_COUNT,
    *SCRAP,
    ADJUSTMENT,
    SHIPMENT,
    SHIPMENT_CORRECTION,
    RECEIPT,
    *PRODUCTION,
    *PRICE_CHANGE,
)


def rule_code() -> Column:
    """Return the trimmed rule code. The ledger stores the raw value, including padding."""
    return trimmed("txn_rule_code")


def rule_is(*codes: str) -> Column:
    return expr(f"{trimmed_sql('txn_rule_code')} IN ({', '.join(map(repr, codes))})")


def event_month() -> Column:
    """Truncate the event date to the first day of its month, aliased as ``month``."""
    return trunc(EVENT_DATE, "month").alias("month")


def is_rejected() -> Column:
    """Check whether the goods failed quality inspection."""
    return isnotnull(cleaned("quality_reject_code"))
