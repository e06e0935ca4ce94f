"""Test the cost, production, stock and supply reports against hand-calculated values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from plantledger.sources.schemas import BUDGET_STANDARD
from tests.support import (
    APRIL,
    JULY,
    JUNE,
    MAY,
    booking,
    collect_sorted_tuples,
    version,
)


def test_rollup_level_distinguishes_subtotals_from_null_keys(run):
    rows = [
        booking(1, usd=6, hiermstr_region="EU"),
        booking(2, usd=2),
        booking(3, plant=None),
    ]
    result_df = run("cost_rollup_by_hierarchy", txn_ledger=rows).filter("level != 2")
    assert collect_sorted_tuples(
        result_df, "level", "region", "plant", "txn_rows", "cost_usd", "share_of_parent"
    ) == [
        (0, None, None, 3, 8, None),
        (1, None, None, 2, 2, 0.25),
        (1, "EU", None, 1, 6, 0.75),
        (3, None, None, 1, 0, 0),
        (3, None, "P1", 1, 2, 1),
        (3, "EU", "P1", 1, 6, 1),
        (4, None, None, 1, 0, None),
        (4, None, "P1", 1, 2, 1),
        (4, "EU", "P1", 1, 6, 1),
    ]


def test_cost_trend_fills_missing_months_and_resets_ytd(run):
    costs = [
        (date(2024, 11, 30), 1),
        (date(2024, 12, 1), 10),
        (date(2025, 2, 9), 100),
        (None, 5),
    ]
    rows = [booking(1, day=day, usd=usd) for day, usd in costs]
    assert collect_sorted_tuples(run("plant_cost_trend", txn_ledger=rows)) == [
        ("P1", date(2024, 11, 1), 1, None, 1, 1),
        ("P1", date(2024, 12, 1), 10, 9, 11, 11),
        ("P1", date(2025, 1, 1), 0, -10, 11, 0),
        ("P1", date(2025, 2, 1), 100, 100, 110, 100),
    ]


def test_cost_benchmark_compares_plants_on_shared_parts_only(run):
    rows = [
        booking(1, qty=10, usd=40),
        booking(2, qty=10, usd=10, plant="P2"),
        booking(3, qty=30, usd=70, plant="P3"),
        booking(4, usd=999, part="B"),
    ]
    assert collect_sorted_tuples(run("plant_cost_benchmark", txn_ledger=rows)) == [
        ("P1", MAY, 1, 40, 20, 20, 2),
        ("P2", MAY, 1, 10, 27.5, -17.5, pytest.approx(10 / 27.5)),
        ("P3", MAY, 1, 70, 75, -5, pytest.approx(70 / 75)),
    ]


def test_currency_exposure_unpivots_prices_and_preserves_signs(run):
    rows = [
        booking(
            1, qty=2, price=6, ep_cost_amt=5, ep_currency_code="EUR ", le_cost_amt=1
        ),
        booking(2, qty=-1, ep_cost_amt=3, ep_currency_code="EUR"),
        booking(3, qty=None, price=6, ep_cost_amt=5, ep_currency_code="EUR"),
        booking(4, ep_cost_amt=7, ep_currency_code="eur"),
    ]
    assert collect_sorted_tuples(run("currency_exposure", txn_ledger=rows)) == [
        ("ep", "EUR", MAY, 2, 7, 12, -3),
        ("ep", "eur", MAY, 1, 7, 0, 7),
        ("le", None, MAY, 1, 2, 0, 2),
    ]


def test_constant_currency_rounds_unit_price_before_multiplying_by_quantity(run):
    quotes = [(APRIL, "9"), (MAY, "0.5"), (JUNE, "9")]
    rates = [
        {"cd_currency": "EUR", "dt_effective": d, "pc_us_ratio": r} for d, r in quotes
    ]
    rows = [
        booking(
            1, qty=10**9, usd=5, ep_cost_amt=Decimal("3e-9"), ep_currency_code=" EUR"
        ),
        booking(2, ep_cost_amt=1, ep_currency_code="EUR"),
        booking(3, usd=7, ep_cost_amt=7, ep_currency_code="USD"),
    ]
    result_df = run("constant_currency_cost", MAY, txn_ledger=rows, fx_rates=rates)
    metric_cols = "actual_usd constant_usd fx_effect_usd skipped_rows".split()
    assert collect_sorted_tuples(result_df, *metric_cols) == [(5, 2, 3, 2)]


def test_earned_hours_exclude_scrap(run):
    txns = [
        ("80E", 6, "1"),
        ("51", 2, " 1"),
        ("74", 50, "1"),
        ("80", 1, " "),
        ("51E", -1, None),
    ]
    rows = [
        booking(1, rule, qty, shift_code=shift, **{BUDGET_STANDARD: 2})
        for rule, qty, shift in txns
    ]
    result_df = run("workcenter_shift_output", txn_ledger=rows)
    assert collect_sorted_tuples(
        result_df, "shift", "made_qty", "scrap_qty", "earned_hours", "scrap_rate"
    ) == [
        (None, 1, -1, 2, None),
        ("1", 6, 2, 12, 0.25),
    ]


def test_scrap_top_causes_computes_share_of_total_scrap(run):
    rows = [booking(1, "51", usd=1, part=part) for part in [*"JIHGFEDCBA", None]]
    rows += [booking(2, "51E", usd=5, part="Z"), booking(3, "58", usd=100)]
    result_df = run("scrap_top_causes", txn_ledger=rows)
    assert collect_sorted_tuples(
        result_df, "position", "part_num", "cumulative_share"
    ) == [
        (rank, part, (4 + rank) / 16)
        for rank, part in enumerate(["Z", None, *"ABCDEFGH"], 1)
    ]


def test_stock_balance_allows_negatives_and_tracks_running_minimum(run):
    movements = [
        (APRIL, "74", 5),
        (APRIL, "51", 1),
        (MAY, "64", 4),
        (MAY, "34", -3),
        (JUNE, "64C", 9),
    ]
    movements += [(JULY, "51E", -10), (None, "74", 100)]
    rows = [booking(1, rule, qty, day=day) for day, rule, qty in movements]
    assert collect_sorted_tuples(run("stock_movement_balance", txn_ledger=rows)) == [
        ("P1", "A", APRIL, 5, 1, 4, 4),
        ("P1", "A", MAY, 0, 7, -3, -3),
        ("P1", "A", JULY, 10, 0, 7, -3),
    ]


def test_unit_cost_history_starts_new_interval_when_price_reverts(run):
    def make_priced_row(txn_id, day, amount, **overrides):
        return booking(
            txn_id, day=day, ep_cost_amt=amount, ep_currency_code="EUR", **overrides
        )

    rows = [
        make_priced_row(1, APRIL, 2),
        make_priced_row(2, MAY, 2),
        make_priced_row(9, MAY, 8, **version(None)),
    ]
    rows += [
        make_priced_row(3, JUNE, 9),
        make_priced_row(4, JUNE, 3),
        make_priced_row(5, JULY, 2),
        make_priced_row(6, JULY, None),
    ]
    result_df = run("unit_cost_history", txn_ledger=rows)
    assert collect_sorted_tuples(
        result_df, "valid_from", "valid_to", "ep_cost_amt", "days_seen"
    ) == [
        (APRIL, JUNE, 2, 2),
        (JUNE, JULY, 3, 1),
        (JULY, date.max, 2, 1),
    ]


def test_cycle_count_accuracy_excludes_null_variances(run):
    def make_cycle_count(variance, **overrides):
        return booking(1, "50", part_four_wall_variance_qty=variance, **overrides)

    rows = [
        *[make_cycle_count(0)] * 2,
        make_cycle_count(-3, price=2),
        make_cycle_count(1),
        make_cycle_count(None, verification_cnt=4),
    ]
    rows.append(make_cycle_count(None, day=JUNE, verification_crct_cnt=1))
    result_df = run("cycle_count_accuracy", txn_ledger=rows)
    metric_cols = (
        "counts exact_counts accuracy abs_variance_qty abs_variance_usd checks".split()
    )
    assert collect_sorted_tuples(
        result_df, "month", *metric_cols, "corrected_checks"
    ) == [
        (MAY, 4, 2, 0.5, 4, 6, 4, 0),
        (JUNE, 0, 0, None, 0, 0, 0, 1),
    ]


def test_part_is_slow_moving_at_90_idle_days(run):
    def make_part(base_num, end=JULY):
        date_fields = {
            "effective_in_date": JUNE,
            "effective_out_date": end,
            "df_row_created_date": MAY,
        }
        return {"gsdb_site_code": "P1 ", "part_base_num": base_num, **date_fields}

    movements = [("A", 90, 1), ("A", 1, 0), ("A", 0, 1), ("B", 89, -1)]
    rows = [
        booking(1, qty=qty, day=JUNE - timedelta(days_ago), part_base_num=base)
        for base, days_ago, qty in movements
    ]
    parts = [*map(make_part, "ABC"), make_part("D", end=JUNE)]
    result_df = run("slow_moving_parts", txn_ledger=rows, part_master=parts)
    assert collect_sorted_tuples(result_df, "part_base_num", "idle_days") == [
        ("A", 90),
        ("C", None),
    ]


def test_purchase_price_variance_requires_po_and_actual_prices(run):
    receipts = [(3, 5, 4, "S1"), (-1, 5, 4, "S1"), (9, None, 4, "S1"), (2, 1, 0, None)]
    rows = [
        booking(
            1,
            "74",
            qty,
            price=actual_price,
            po_unit_cost_amt_usd=po_price,
            gsdb_shipped_from_code=site,
        )
        for qty, po_price, actual_price, site in receipts
    ]
    assert collect_sorted_tuples(run("purchase_price_variance", txn_ledger=rows)) == [
        ("P1", None, MAY, 1, 2, 0, 2, None),
        ("P1", "S1", MAY, 2, 10, 8, 2, 0.25),
    ]


def test_customs_gap_excludes_shipments_with_missing_values(run):
    shipments = [
        ("64", 2, 5, 8),
        ("64", 1, 100, None),
        ("64", None, 1, 1),
        ("64C", 9, 9, 9),
    ]
    rows = [
        booking(
            1,
            rule,
            qty,
            tp_unit_cost_amt_usd=transfer_price,
            cusinv_cost_amt_usd=customs_price,
        )
        for rule, qty, transfer_price, customs_price in shipments
    ]
    result_df = run("interplant_transfer_values", txn_ledger=rows)
    assert collect_sorted_tuples(result_df) == [("P1", None, MAY, 3, 3, 110, 16, 6, 2)]


def test_receipt_with_null_quantity_clears_in_transit_status(run):
    def make_movement(notice, rule, qty, day):
        plant, counterparty = ("P1", "P2") if rule == "64" else ("P2", "P1")
        route = {"plant": plant, "gsdb_shipped_from_code": counterparty}
        return booking(1, rule, qty, day=day, adv_shipping_notice_num=notice, **route)

    receipts = [
        ("a", 2, JUNE),
        (" a", 3, JULY),
        ("b", None, None),
        ("c", 6, JUNE),
        ("e", 1, JUNE),
    ]
    rows = [make_movement(notice, "64", 5, MAY) for notice in [*"abcd", None]]
    rows += [make_movement(notice, "74", qty, day) for notice, qty, day in receipts]
    result_df = run("shipment_receipt_matching", txn_ledger=rows)
    assert collect_sorted_tuples(
        result_df, "notice", "received_qty", "received_on", "outcome"
    ) == [
        ("a", 5, JULY, "matched"),
        ("b", 0, None, "short"),
        ("c", 6, JUNE, "over"),
        ("d", 0, None, "in_transit"),
    ]


def test_supplier_scorecard_uses_lower_median_of_valid_transit_times(run):
    def make_receipt(shipment_date, reject_code=None):
        fields = {"shipment_date": shipment_date, "quality_reject_code": reject_code}
        return booking(1, "74", usd=10, gsdb_shipped_from_code="S1 ", **fields)

    rows = [
        make_receipt("2025-4-30", "Q"),
        make_receipt("2025-4-21", " "),
        *[make_receipt("soon")] * 2,
    ]
    rows += [booking(2, "34", usd=-4, gsdb_shipped_from_code="S2"), booking(3, "74")]
    sites = [
        {"cd_supplr_site": "S1", "na_site_name": name}
        for name in ("Alder", " Birch", None)
    ]
    result_df = run("supplier_scorecard", txn_ledger=rows, site_a=sites)
    metric_cols = (
        "receipts reject_rate received_usd returned_usd median_transit_days".split()
    )
    assert collect_sorted_tuples(result_df, "supplier", "site_name", *metric_cols) == [
        ("S1", "Birch", 4, 0.25, 40, 0, 1),
        ("S2", None, 0, None, 0, 4, None),
    ]


def test_substitution_groups_are_undirected_and_ignore_empty_part_numbers(run):
    edges = [
        ("-C-", "B", 1),
        ("-A-", " B", 2),
        ("--", "A", 4),
        ("--", "D", 8),
        ("-D-", None, None),
    ]
    rows = [
        booking(1, part=part, ref_part_base_num=ref_part, usd=usd)
        for part, ref_part, usd in edges
    ]
    result_df = run("part_substitution_groups", txn_ledger=rows)
    assert collect_sorted_tuples(
        result_df, "part_num", "group_id", "group_size", "group_cost_usd"
    ) == [
        *[(part, "-A-", 3, 3) for part in ("-A-", "-B-", "-C-")],
        ("-D-", "-D-", 1, 0),
    ]


def split(tag, parent_tag, rule="80", **overrides):
    return booking(
        1, rule, lift_tag_cnum=tag, original_lift_tag_cnum=parent_tag, **overrides
    )


def test_lift_tag_origin_follows_smallest_parent_and_is_null_for_cycles(run):
    rows = [split(*edge) for edge in ("bb", "cb", "cz", "dc", "ea", "pq", "qp", "rq")]
    result_df = run("lift_tag_origin", txn_ledger=rows)
    assert collect_sorted_tuples(result_df, "tag", "origin_tag", "depth", "looped") == [
        *[(tag, "b", depth, False) for depth, tag in enumerate("bcd")],
        ("e", "a", 1, False),
        *[(tag, None, None, True) for tag in "pqr"],
    ]


def test_rejected_lot_trace_finds_nearest_source_and_breaks_ties_by_smallest_tag(run):
    rows = [split(*edge) for edge in ("ca", "cb", "dc", "db", "ed", "ae", "yx")]
    rows += [split(tag, None, "74", quality_reject_code="Q") for tag in "ab"]
    rows.append(split("x", None, quality_reject_code="Q"))
    actual = collect_sorted_tuples(
        run("rejected_lot_trace", txn_ledger=rows), "tag", "hops", "source_tag"
    )
    assert actual == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("c", 1, "a"),
        ("d", 1, "b"),
        ("e", 2, "b"),
    ]


def test_unit_cost_drift_requires_five_distinct_dates_spanning_90_days(run):
    offsets_by_part = {
        "A": [0, 15, 30, 60, 90],
        "brief": [0, 15, 30, 60, 89],
        "few": [0, 0, 30, 60, 90],
    }
    rows = [
        booking(1, day=APRIL + timedelta(offset), price=2 ** (offset // 15), part=part)
        for part in offsets_by_part
        for offset in offsets_by_part[part]
    ]
    result_df = run(
        "unit_cost_drift", txn_ledger=[*rows, booking(2, day=JULY, price=0)]
    )
    assert collect_sorted_tuples(result_df) == [
        ("A", 5, pytest.approx(4), pytest.approx(64))
    ]
