"""Test sketch estimates against exact results on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from random import Random

from plantledger.reports import sketches
from plantledger.sources.schemas import COST_USD, EVENT_DATE, PART_FIELDS
from tests.support import create_df, collect_sorted_tuples


def test_distinct_part_estimates_are_within_tolerance_at_every_rollup_level(
    spark, tmp_path
):
    rng = Random(1)
    months = [date(2025, 1, 1), date(2025, 2, 1), None]
    rows = [
        (rng.choice(["P1", "P1", None]), rng.choice(months), str(rng.randrange(40_000)))
        for _ in range(60_000)
    ]
    rows += [("P2", months[0], ""), ("P3", months[0], None)]
    parts_by_group = defaultdict(set)
    for plant, month, part in rows[:-1]:
        for group in ((0, None, None), (1, plant, None), (2, plant, month)):
            parts_by_group[group].add(part)

    ledger_df = create_df(
        spark, f"plant string, {EVENT_DATE} date, part_num string", rows
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            sketches.active_parts(ledger_df, str(tmp_path))
        )
    }
    assert estimates.keys() == parts_by_group.keys()
    assert all(
        abs(estimates[group] / len(parts) - 1) <= 0.05
        for group, parts in parts_by_group.items()
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    rng = Random(2)
    amounts = {
        plant: [Decimal(f"{rng.randrange(-(10**25), 10**25)}e-9") for _ in range(size)]
        for plant, size in (("P1", 30_000), ("P2", 7), (None, 1))
    }
    amounts["P3"] = [Decimal(5)] * 500 + [Decimal(0)] * 400
    rows = [
        (plant, " 80", value)
        for plant, values in amounts.items()
        for value in [*values, None]
    ]
    ledger_df = create_df(
        spark, f"plant string, txn_rule_code string, {COST_USD} decimal(38,9)", rows
    )

    actual = collect_sorted_tuples(sketches.cost_quantiles(ledger_df))
    assert {row[:3] for row in actual} == {
        (p, "80", len(values)) for p, values in amounts.items()
    }
    for plant, _, size, *estimates in actual:
        sorted_amounts = sorted(map(abs, amounts[plant]))
        tolerance = 0.005 * size + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_busiest_parts_finds_all_heavy_hitters_regardless_of_row_order(spark):
    rare_parts = [(None, f"B{i}", None, None) for i in range(25_000)]
    heavy_hitters = {
        ("A", "hot", None, None): 14_000,
        (None, None, None, None): 401,
        (None, "NULL", None, None): 200,
        ("NULL", None, None, None): 200,
    }
    rows = [
        *Counter(heavy_hitters).elements(),
        *[("A", "nearly", None, None)] * 199,
        *rare_parts,
    ]
    schema = ", ".join(f"{field} string" for field in PART_FIELDS)
    for input_rows in (rows, Random(3).sample(rows, len(rows))):
        actual = collect_sorted_tuples(
            sketches.busiest_parts(create_df(spark, schema, input_rows))
        )
        assert {row[:4]: row[4:] for row in actual} == {
            p: (n, 40_000) for p, n in heavy_hitters.items()
        }
