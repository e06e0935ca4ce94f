"""Normalize strings from the plant systems, which contain padding and NUL characters."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when

from plantledger.functions.columns import ColumnOrName

NUL = "\x00"

# The characters with the Unicode White_Space property. Spark's default trim strips only U+0020.
_ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r "
WHITE_SPACE = (
    f"{_ASCII_WHITE_SPACE}\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_SHORT_INTEGER_PATTERN = r"\A([0-9]{1,3}|[+-][0-9]{1,2})\z"


def trimmed_sql(text: str) -> str:
    """Build SQL for ``trimmed``. ASCII text uses a smaller trim set, several times faster."""
    is_ascii = f"length({text}) = octet_length({text})"
    return f"trim(BOTH if({is_ascii}, '{_ASCII_WHITE_SPACE}', '{WHITE_SPACE}') FROM {text})"


def trimmed(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace. NUL does not count as whitespace."""
    return expr(trimmed_sql(text))


def cleaned(text: str) -> Column:
    """Normalize a key field: trim, then remove all NULs, returning null if the result is empty."""
    return expr(f"nullif(replace({trimmed_sql(text)}, chr(0)), '')")


def is_populated(text: str) -> Column:
    """Check for any non-NUL character. Source systems fill unset fields with NULs."""
    return expr(f"replace({text}, chr(0)) != ''")


def tidied(text: str) -> Column:
    """Trim, or return null if unset. Unlike ``cleaned``, keep NULs and return '' for blanks."""
    return when(is_populated(text), trimmed(text))


def padded_department(text: str) -> Column:
    """Trim a department code and zero-pad short numeric codes to four characters."""
    code = trimmed_sql(text)
    return expr(
        f"if({code} RLIKE r'{_SHORT_INTEGER_PATTERN}', lpad({code}, 4, '0'), {code})"
    )


def join_with_hyphens(*columns: ColumnOrName) -> Column:
    """Concatenate columns with hyphens, treating nulls as empty strings to preserve positions."""
    return concat_ws("-", *(coalesce(column, lit("")) for column in columns))
