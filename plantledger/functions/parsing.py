"""Parse strings into typed values. Invalid input returns null and never raises.

Spark's casts accept more than the feed's formats allow (control characters, non-ASCII digits,
a year on its own), so each parser validates the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lpad

from plantledger.functions.decimals import AMOUNT_TYPE
from plantledger.functions.text import trimmed_sql

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_MANTISSA_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_SCALED_ZERO_PATTERN = r"[+-]?(0+(\.0*)?|\.0+)[eE][+-]?[0-9]+"
_DECIMAL_PATTERN = (
    rf"(?!{_SCALED_ZERO_PATTERN}){_MANTISSA_PATTERN}([eE][+-]?0*[0-9]{{1,4}})?"
)
# Values that round to 0 at scale 9 but that a cast would reject or expand digit by digit.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"{_SCALED_ZERO_PATTERN}|{_MANTISSA_PATTERN}[eE]-0*[1-9][0-9]{{4,}}"
)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIMESTAMP_PATTERN = r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})\.([0-9]{2})\.([0-9]{2}(\.[0-9]+)?)"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{_PADDING_PATTERN}(?:{pattern}){_PADDING_PATTERN}\z'"


def _trim_if_matches_sql(text: str, pattern: str, otherwise: str = "NULL") -> str:
    """Build SQL that returns the trimmed text on a full pattern match, else ``otherwise``."""
    return f"if({_full_match_sql(text, pattern)}, {trimmed_sql(text)}, {otherwise})"


def read_integer(text: str) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. '12.000' and '1e2' are invalid."""
    return expr(f"try_cast({_trim_if_matches_sql(text, _INTEGER_PATTERN)} AS bigint)")


def read_decimal(text: str) -> Column:
    """Parse a number with optional decimal point and exponent, rounding HALF_UP to nine places."""
    zero_fallback_sql = (
        f"if({_full_match_sql(text, _ZERO_OR_UNDERFLOW_PATTERN)}, '0', NULL)"
    )
    return expr(
        f"try_cast({_trim_if_matches_sql(text, _DECIMAL_PATTERN, otherwise=zero_fallback_sql)} AS {AMOUNT_TYPE})"
    )


def read_date(text: str) -> Column:
    """Parse a valid calendar date in yyyy-M-d format."""
    return expr(f"try_cast({_trim_if_matches_sql(text, _DATE_PATTERN)} AS date)")


def read_timestamp(text: str) -> Column:
    """Parse a yyyy-MM-dd-HH.mm.ss UTC timestamp, truncating any fraction to microseconds."""
    iso_sql = f"regexp_replace({_trim_if_matches_sql(text, _TIMESTAMP_PATTERN)}, r'{_TIMESTAMP_PATTERN}', '$1T$2:$3:$4Z')"
    return expr(f"try_cast({iso_sql} AS timestamp_ltz)")


def read_universal_id(text: str) -> Column:
    """Zero-pad or truncate a numeric ID to ten characters. Return null if it is not numeric."""
    return lpad(read_integer(text).cast("string"), 10, "0")
