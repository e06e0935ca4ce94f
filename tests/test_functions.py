"""Test text normalization, parsing and exact arithmetic. The corrupted text is synthetic."""

import operator
import sys
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product
from random import Random

import pytest

from plantledger.functions import dates, decimals, parsing, text
from tests.support import create_df, collect_as_dicts, collect_sorted_tuples, utc

MAX_DECIMAL = Decimal("9" * 29 + "." + "9" * 9)
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

CASES = {
    text.trimmed: {
        " a b\t\n": "a b",
        f"{IDEOGRAPHIC_SPACE} \N{MICRO SIGN}\N{NO-BREAK SPACE}\r": "\N{MICRO SIGN}",
        "\0 a ": "\0 a",
        "\N{ZERO WIDTH SPACE}a\x1f": "\N{ZERO WIDTH SPACE}a\x1f",
        "  ": "",
    },
    text.cleaned: {
        " 12 ": "12",
        "1\x002\0": "12",
        "A \0": "A ",
        "\0\0": None,
        "   ": None,
    },
    text.tidied: {"\0": None, "": None, "   ": "", " A\0": "A\0", " \0 ": "\0"},
    text.padded_department: {
        " 7": "0007",
        "-5": "00-5",
        "+12": "0+12",
        "-123": "-123",
        "12345": "12345",
        "X7": "X7",
        "1.5": "1.5",
        "7\0": "7\0",
        "\N{ARABIC-INDIC DIGIT SEVEN}": "\N{ARABIC-INDIC DIGIT SEVEN}",
        "": "",
    },
    parsing.read_universal_id: {
        "42": "0000000042",
        "+0042": "0000000042",
        "-7": "00000000-7",
        "12345678901": "1234567890",
        "abc": None,
    },
    parsing.read_integer: {
        f"{IDEOGRAPHIC_SPACE}+012\n": 12,
        "0" * 30 + "5": 5,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            [str(2**63), "12.000", "1e2", "0x1A", "1 2", "12\0", "\x1f1", "-", ""]
        ),
    },
    parsing.read_decimal: {
        ".75": Decimal("0.75"),
        "5.": Decimal(5),
        f"1.5E1{IDEOGRAPHIC_SPACE}": Decimal(15),
        "1.2345678905": Decimal("1.234567891"),
        "-1.2345678905": Decimal("-1.234567891"),
        "1." + "0" * 50 + "1": Decimal(1),
        "5e-10": Decimal("1e-9"),
        "1e28": Decimal("1e28"),
        str(MAX_DECIMAL): MAX_DECIMAL,
        **dict.fromkeys(
            ["0e99", "-0.0E+999999999999", "7e-99999999999", "1e-9999"], Decimal(0)
        ),
        **dict.fromkeys(
            ["1e29", f"{MAX_DECIMAL}5", "1e999999999", "1,5", "NaN", "1.5d", ".", ""]
        ),
    },
    parsing.read_date: {
        " 2025-8-3 ": date(2025, 8, 3),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["2025-02-29", "2025-13-01", "0000-01-01", "2025", "2025-08-03T10", ""]
        ),
    },
    parsing.read_timestamp: {
        "2025-03-09-02.30.00": utc(2025, 3, 9, 2, 30),
        "2025-08-03-10.20.30.5 ": utc(2025, 8, 3, 10, 20, 30, 500_000),
        "2025-08-03-10.20.30.999999999999": utc(2025, 8, 3, 10, 20, 30, 999_999),
        **dict.fromkeys(["2025-08-03", "2025-08-03-24.00.00", "2025-08-03-10.20.60"]),
        **dict.fromkeys(
            ["2025-02-30-10.20.30", "2025-08-03 10:20:30", "2025-08-03-10.20.30."]
        ),
    },
}


@pytest.fixture(params=["spark", "scattered"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("function", CASES)
def test_text_function(session, function):
    expected = CASES[function] | {None: None}
    input_df = create_df(session, "raw string", zip(expected))
    assert (
        dict(
            collect_sorted_tuples(
                input_df.select("raw", function("raw").alias("value"))
            )
        )
        == expected
    )


def test_whitespace_matches_unicode_definition():
    # Unlike Unicode, Python also treats the four information separators as whitespace.
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_join_with_hyphens_treats_nulls_as_empty_strings(spark):
    input_df = create_df(
        spark, "a string, b string, c string", [(None, "B", None), (None, None, None)]
    )
    assert collect_sorted_tuples(
        input_df.select(text.join_with_hyphens("a", "b", "c"))
    ) == [("--",), ("-B-",)]


def test_timestamps_truncate_in_utc_including_before_epoch(session):
    timestamps = [utc(1969, 12, 31, 23, 59, 59, 999_999), utc(2025, 7, 1, 0, 45)]
    truncated_df = create_df(session, "moment timestamp", zip(timestamps)).select(
        dates.utc_date("moment"), dates.period_start("moment", timedelta(hours=1))
    )
    assert collect_sorted_tuples(truncated_df) == [
        (date(1969, 12, 31), utc(1969, 12, 31, 23)),
        (date(2025, 7, 1), utc(2025, 7, 1)),
    ]


def compute_expected_decimal(operation, left, right):
    if left is None or right is None:
        return None
    with localcontext(prec=100):
        result = operation(left, right).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        return result if abs(result) <= MAX_DECIMAL else None


def test_decimal_arithmetic_is_exact_across_magnitudes(session):
    rng = Random(1)
    amounts = [
        None,
        MAX_DECIMAL,
        *map(Decimal, ["0", "1", "0.5", "-1e-9", "5e-9", "0.918273645"]),
    ]
    amounts += [Decimal(f"{rng.randrange(-(10**n), 10**n)}e-9") for n in range(2, 39)]
    quantities = [None, 0, 1, -7, 10**9, 2**63 - 1, -(2**63)]
    operands = create_df(
        session,
        f"a {decimals.AMOUNT_TYPE}, b {decimals.AMOUNT_TYPE}, n bigint",
        ((a, b, rng.choice(quantities)) for a, b in product(amounts, repeat=2)),
    )
    result_columns = {
        "sum": decimals.add_amounts("a", "b"),
        "difference": decimals.subtract_amounts("a", "b"),
        "product": decimals.multiply_by_rate("a", "b"),
        "products": decimals.multiply_by_rates(["a", "b"], ["b", "a"]),
        "multiple": decimals.multiply_by_quantity("a", "n"),
        "tenth": decimals.divide_by_ten("a"),
    }
    for row in collect_as_dicts(operands.repartition(2).withColumns(result_columns)):
        a, b = row["a"], row["b"]
        assert row["sum"] == compute_expected_decimal(operator.add, a, b)
        assert row["difference"] == compute_expected_decimal(operator.sub, a, b)
        assert row["product"] == compute_expected_decimal(operator.mul, a, b)
        assert row["products"] == [row["product"]] * 2
        assert row["multiple"] == compute_expected_decimal(operator.mul, a, row["n"])
        assert row["tenth"] == compute_expected_decimal(operator.truediv, a, 10)


def test_divide_by_quantity_avoids_double_rounding(session):
    amounts = [MAX_DECIMAL, *map(Decimal, ["10", "-3e-9", "1e-9", "4.999999999"])]
    pairs = list(product(amounts, [1, 2, -3, 10**10, 2**63 - 1]))
    operands = create_df(
        session, f"a {decimals.AMOUNT_TYPE}, n bigint", [*pairs, (Decimal(1), 0)]
    )
    for a, n, quotient in collect_sorted_tuples(
        operands.withColumn("quotient", decimals.divide_by_quantity("a", "n"))
    ):
        assert quotient == (
            compute_expected_decimal(operator.truediv, a, n) if n else None
        )
