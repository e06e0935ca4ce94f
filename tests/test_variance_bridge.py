"""Tests comparing the variance bridge with a brute-force search over all segments."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations
from random import Random

from plantledger.reports.variance import (
    DIMENSIONS,
    NARROWING_SHARE,
    REMAINDER,
    variance_bridge,
)
from plantledger.sources.schemas import COST_USD, EVENT_DATE
from plantledger.sources.tables import read_ledger
from tests.support import ledger_row, collect_sorted_tuples, write_tables

COLUMNS = (
    "plant",
    "cmms_dept_code",
    "gsdb_shipped_from_code",
    "ep_currency_code",
    "shift_code",
)
MARCH, APRIL, JUNE = (date(2025, month, 1) for month in (3, 4, 6))


def run_variance_bridge(spark, folder, bookings, steps):
    rows = [
        ledger_row(
            1, **dict(zip(COLUMNS, dim_values)), **{EVENT_DATE: month, COST_USD: cost}
        )
        for month, dim_values, cost in bookings
    ]
    bridge_df = variance_bridge(
        read_ledger(spark, write_tables(folder, txn_ledger=rows)), steps
    )
    return collect_sorted_tuples(
        bridge_df, "month", "position", "dimensions", *DIMENSIONS, "variance_usd"
    )


def test_each_step_selects_highest_scoring_segment_from_remaining_rows(spark, tmp_path):
    rng = Random(1)
    bookings = [
        (
            month,
            tuple(rng.choices([None, "a", "b"], k=5)),
            Decimal(rng.randrange(10**9)),
        )
        for month in (MARCH, APRIL, JUNE, None)
        for _ in range(150)
    ]
    bookings += [
        (APRIL, ("a", value, "b", value, value), Decimal(10**11)) for value in "ab"
    ]
    bookings.append((APRIL, (None,) * 5, Decimal(10**12)))
    signs = {MARCH: -1, APRIL: 1}
    remaining = [
        (dim_values, signs[month] * cost)
        for month, dim_values, cost in bookings
        if month in signs
    ]

    expected = []
    for position in (1, 2, 3):
        variances = Counter()
        for dim_values, delta in remaining:
            non_null_dims = [
                (name, value) for name, value in zip(DIMENSIONS, dim_values) if value
            ]
            for size in (1, 2, 3):
                variances.update(
                    dict.fromkeys(combinations(non_null_dims, size), delta)
                )
        best_segment = max(
            variances,
            key=lambda s: abs(float(variances[s])) / NARROWING_SHARE ** len(s),
        )
        segment_dims = dict(best_segment)
        values = map(segment_dims.get, DIMENSIONS)
        expected.append(
            (APRIL, position, ", ".join(segment_dims), *values, variances[best_segment])
        )
        remaining = [
            row
            for row in remaining
            if not set(best_segment) <= set(zip(DIMENSIONS, row[0]))
        ]
    expected.append(
        (APRIL, 4, REMAINDER, *[None] * 5, sum(delta for _, delta in remaining))
    )

    assert expected[0][2] == "plant, supplier"
    assert run_variance_bridge(spark, tmp_path, bookings, steps=3) == expected


def test_month_without_variance_has_only_remainder_row(spark, tmp_path):
    bookings = [(month, ("a",) * 5, Decimal(7)) for month in (MARCH, APRIL)]
    assert run_variance_bridge(spark, tmp_path, bookings, steps=1) == [
        (APRIL, 2, REMAINDER, *[None] * 5, 0)
    ]
