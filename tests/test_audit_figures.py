"""Test audit boundary conditions and null handling against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from plantledger.sources.schemas import (
    BUDGET_STANDARD,
    CURRENT_STANDARD,
    EVENT_DATE,
    LOAD_TIME,
    VERSION_TIME,
)
from tests.support import (
    APRIL,
    JULY,
    JUNE,
    MAY,
    booking,
    message,
    collect_sorted_tuples,
    utc,
    version,
)


def make_part_row(base_num, snapshot=JUNE, start=APRIL, end=JULY, **overrides):
    validity_window = {"effective_in_date": start, "effective_out_date": end}
    return {
        "part_base_num": base_num,
        "df_row_created_date": snapshot,
        **validity_window,
        **overrides,
    }


def test_funnel_counts_each_message_under_first_matching_outcome(run):
    messages = [
        *[message(1, status=" PROCESSED\t")] * 2,
        message(1, **{LOAD_TIME: utc(2025, 7, 2)}),
        message(2, status="processed", source_business_date=None),
        message(3, source_business_date=None, txn_rule_code="99"),
        message(4, txn_rule_code=None),
        message(5, txn_rule_code="64"),
    ]
    count_columns = (
        "received wrong_status no_business_date other_rule duplicates kept".split()
    )
    result = run("txn_admission_funnel", txn_messages=messages)
    assert collect_sorted_tuples(result, "plant", "load_date", *count_columns) == [
        (None, JULY, 1, 0, 0, 0, 0, 1),
        ("P1", JULY, 5, 1, 1, 1, 2, 0),
        ("P1", date(2025, 7, 2), 1, 0, 0, 0, 0, 1),
    ]


def test_change_plan_updates_if_any_ledger_row_is_older(run):
    months_by_id = {2: [6, 8], 3: [7, None], 4: [8], 5: [None], 6: [6]}
    result = run(
        "merge_change_plan",
        txn_messages=[
            message(id, **version(7 if id < 6 else None)) for id in range(1, 7)
        ],
        txn_ledger=[
            booking(id, **version(month))
            for id in months_by_id
            for month in months_by_id[id]
        ],
    )
    assert collect_sorted_tuples(
        result, "id", "ledger_rows", "rows_to_update", "action"
    ) == [
        (1, 0, 0, "insert"),
        (2, 2, 1, "update"),
        (3, 2, 0, "skip_equal"),
        (4, 1, 0, "skip_older"),
        (5, 1, 0, "skip_undated"),
        (6, 1, 0, "skip_undated"),
    ]


def test_row_is_withdrawn_only_if_latest_message_is_strictly_newer(run):
    messages = [
        message(1, status=" CANCELLED "),
        message(2, status="ERROR", **version(5)),
        message(3, status="ERROR", **version(6)),
        message(3),
        message(4, txn_rule_code="99"),
        message(5, status="ERROR"),
    ]
    rows = [*map(booking, (1, 1, 2, 3, 4)), booking(5, **version(None))]
    result = run("ledger_withdrawn_rows", txn_messages=messages, txn_ledger=rows)
    assert collect_sorted_tuples(result, "id", "message_status") == [
        *[(1, "CANCELLED")] * 2,
        (4, "PROCESSED"),
    ]


def test_latency_rounds_down_and_ignores_reloads(run):
    def make_message(id, latency_seconds):
        load_time = utc(2025, 7, 3, 12)
        return message(
            id,
            **{
                LOAD_TIME: load_time,
                VERSION_TIME: load_time - timedelta(seconds=latency_seconds),
            },
        )

    messages = [
        make_message(1, -0.5),
        make_message(2, -0.1),
        make_message(3, 86_400.9),
        make_message(4, 86_401),
    ]
    messages.append(messages[0] | {LOAD_TIME: utc(2025, 9, 1)})
    result = run("message_load_latency", txn_messages=messages)
    assert collect_sorted_tuples(result) == [
        ("P1", date(2025, 7, 3), 4, -1, 86_401, 86_401, 1)
    ]


def test_column_profile_distinguishes_blank_padded_and_null(run):
    # The corrupted values are synthetic.
    values = [None, "", " ", "\0", "a", "a\0", "　a", "A", "\U0001f527" * 3]
    messages = [message(id, reason_code=value) for id, value in enumerate(values)]
    result = run("message_column_profile", txn_messages=messages)
    assert collect_sorted_tuples(
        result.filter("column_name IN ('reason_code', 'dealer_id')")
    ) == [
        ("dealer_id", 9, 0, 0, 0, 0, None),
        ("reason_code", 1, 3, 2, 2, 3, 3),
    ]


def test_correction_audit_orders_by_version_time_and_compares_parsed_values(run):
    messages = [
        message(
            1,
            txn_qty="5",
            ep_cost_amt="2",
            **version(3),
            **{LOAD_TIME: utc(2025, 9, 1)},
        ),
        message(1, txn_qty=" +5", ep_cost_amt="2.00", **version(4)),
        message(1, txn_qty="9", **version(5)),
        message(1, txn_qty="5", **version(5), **{LOAD_TIME: utc(2025, 8, 1)}),
        message(
            1,
            txn_qty="5",
            txn_rule_code="34",
            correction_reason_code=" R ",
            **version(6),
        ),
        message(1, txn_qty="77", **version(None)),
    ]
    assert collect_sorted_tuples(
        run("correction_audit_trail", txn_messages=messages)
    ) == [
        (1, utc(2025, 5, 1), utc(2025, 4, 1), 5, 5, 2, None, None),
        (1, utc(2025, 6, 1), utc(2025, 5, 1), 5, -5, None, None, "R"),
    ]


def test_flags_wrong_budget_units_before_and_after_cutover(run):
    def make_message(id, event_date, budget):
        return message(
            id,
            **{EVENT_DATE: event_date, CURRENT_STANDARD: "10", BUDGET_STANDARD: budget},
        )

    budgets = [
        (MAY, "10"),
        (MAY, "1"),
        (JUNE, "1"),
        (JULY, "3"),
        (JULY, "10"),
        (JULY, "0"),
    ]
    messages = [make_message(id, *budget) for id, budget in enumerate(budgets)]
    assert collect_sorted_tuples(
        run("budget_cutover_audit", JUNE, txn_messages=messages)
    ) == [
        ("P1", "after", 2, 0, 1, 0, 6.5),
        ("P1", "before", 2, 0, 0, 1, pytest.approx(0.55)),
        ("P1", "on", 1, 1, 0, 0, None),
    ]


def test_period_close_excludes_messages_loaded_exactly_at_cutoff(run):
    at_cutoff = {LOAD_TIME: utc(2025, 8, 1)}
    messages = [
        message(1, txn_qty="2", ep_cost_amt="3"),
        message(1, txn_qty="2", ep_cost_amt="4", **at_cutoff),
        message(2, ep_cost_amt="10"),
        message(2, ep_cost_amt="10", **at_cutoff, **{EVENT_DATE: date(2025, 8, 1)}),
        message(3, txn_qty="5", txn_rule_code="34", **at_cutoff, **{EVENT_DATE: JUNE}),
    ]
    assert collect_sorted_tuples(
        run("period_close_restatement", txn_messages=messages)
    ) == [
        ("P1", JUNE, None, 0, 0, 0, 1, -5, 0, 0),
        ("P1", JULY, None, 2, 3, 16, 1, 2, 8, -8),
    ]


def test_posting_reconciliation_assigns_first_matching_outcome(run):
    def make_posting(id, doc_number, posting_date="2025-5-31", **overrides):
        return booking(
            id,
            usd=id,
            s4_material_doc_number=doc_number,
            s4_posting_date=posting_date,
            **overrides,
        )

    plant_mismatch = {"s4_plant": "X", "hiermstr_oploc": "Y"}
    rows = [
        make_posting(1, " "),
        make_posting(2, "D1", **plant_mismatch),
        make_posting(3, " D1"),
        *[make_posting(4, "D1", s4_material_doc_year=2025, s4_plant="X")] * 2,
        make_posting(5, "D2", None, **plant_mismatch),
        make_posting(6, "D3", "2025-2-30"),
        make_posting(7, "D4", "2024-5-1"),
    ]
    result = run("accounting_posting_reconciliation", txn_ledger=rows)
    assert collect_sorted_tuples(result, "outcome", "txn_rows", "cost_usd") == [
        ("matched", 2, 8),
        ("other_period", 1, 7),
        ("shared_document", 2, 5),
        ("undated", 1, 6),
        ("unposted", 1, 1),
        ("wrong_plant", 1, 5),
    ]


def test_double_booking_requires_different_id_within_five_minutes(run):
    def make_booking(id, seconds, qty=1):
        return booking(
            id, qty=qty, **{VERSION_TIME: utc(2025, 5, 1) + timedelta(seconds=seconds)}
        )

    rows = [
        make_booking(1, 0),
        *[make_booking(2, 0)] * 2,
        make_booking(3, 300),
        make_booking(4, 600.001),
        make_booking(4, 601),
    ]
    rows += [
        make_booking(5, 0, qty=0),
        make_booking(6, 0, qty=0),
        make_booking(7, 0, qty=2),
    ]
    result = run("suspected_double_bookings", txn_ledger=rows)
    assert collect_sorted_tuples(result, "id", "earlier_id") == [(2, 1), (3, 2)]


def test_monetary_unit_sample_selects_id_at_each_sampling_interval(run):
    amounts = [
        (1, 9999),
        (2, -1),
        (3, 0),
        (4, 12_500),
        (4, 12_500),
        (5, None),
        (6, "4999.999"),
    ]
    rows = [booking(id, usd=usd) for id, usd in amounts]
    result = run("audit_monetary_unit_sample", txn_ledger=rows)
    assert collect_sorted_tuples(result) == [(2, 1, 10_000, 1), (4, 25_000, 35_000, 2)]


def test_outliers_differ_from_lower_median_by_more_than_factor_of_three(run):
    prices = {
        "A": ["0.9", 1, 3, 4, 9, "9.1"],
        "few": [1, 1, 1, 50],
        "free": [0, 0, 0, 0, 50],
    }
    rows = [
        booking(1, qty=10, price=price, part=part)
        for part in prices
        for price in prices[part]
    ]
    result = run("unit_cost_outliers", txn_ledger=rows)
    assert collect_sorted_tuples(
        result, "ep_cost_amt_usd", "median_usd", "direction", "impact_usd"
    ) == [
        (Decimal("0.9"), 3, "low", -21),
        (Decimal("9.1"), 3, "high", 61),
    ]


def test_fx_rate_is_stale_after_seven_days(run):
    def make_message(id, day):
        event_fields = {EVENT_DATE: day and date(2025, 7, day)}
        return message(
            id,
            ep_cost_amt="1",
            ep_currency_code="EUR ",
            le_cost_amt="n/a",
            **event_fields,
        )

    quotes = [(date(2025, 7, 2), "1.1"), (date(2025, 7, 20), "n/a")]
    result = run(
        "fx_rate_coverage",
        txn_messages=[
            make_message(id, day) for id, day in enumerate([1, 9, 10, 20, None])
        ],
        fx_rates=[
            {"cd_currency": "EUR", "dt_effective": d, "pc_us_ratio": r}
            for d, r in quotes
        ],
    )
    assert collect_sorted_tuples(result) == [
        ("EUR", None, 1, 1, 0, 0, None),
        ("EUR", JULY, 4, 0, 2, 1, 8),
    ]


def test_lookup_audit_counts_matches_before_deduplication(run):
    result = run(
        "lookup_match_audit",
        txn_messages=[*[message(1, **{EVENT_DATE: JUNE})] * 2, message(2)],
        part_master=[
            make_part_row("B1"),
            make_part_row("B1"),
            make_part_row("B1", start=MAY),
            make_part_row("B1", snapshot=MAY),
        ],
        site_a=[{"cd_supplr_site": "P1"}],
        site_b=[{"cd_supplr_site": "P1"}],
    )
    result = result.filter("lookup IN ('part', 'plant', 'site')")
    assert collect_sorted_tuples(result) == [
        ("part", "P1", 1, 0, 2, 2),
        ("plant", "P1", 3, 0, 0, 0),
        ("site", "P1", 0, 3, 0, 1),
    ]


def test_snapshot_diff_compares_only_latest_two_snapshots(run):
    rows = [
        make_part_row("ancient", APRIL),
        *[
            make_part_row("same", MAY, part_desc="Nut"),
            make_part_row(" same", part_desc="Nut "),
        ],
        *[
            make_part_row("named", MAY),
            make_part_row("named"),
            make_part_row("named", part_desc="Bolt"),
        ],
        *[
            make_part_row("gone", MAY, end=None),
            make_part_row("new"),
            make_part_row("undated", None),
        ],
    ]
    result = run("part_master_snapshot_diff", part_master=rows)
    assert collect_sorted_tuples(
        result, "part_base_num", "change", "old_out_date", "new_out_date", "new_desc"
    ) == [
        ("gone", "removed", None, None, None),
        ("named", "changed", JULY, JULY, "Bolt"),
        ("new", "added", None, JULY, None),
    ]


def test_adjacent_validity_windows_have_no_overlap_or_gap(run):
    def make_window(base_num, start_day, end_day):
        return make_part_row(
            base_num,
            start=date(2025, 5, start_day),
            end=end_day and date(2025, 5, end_day),
        )

    day_ranges = [(1, 10), (1, 10), (5, 8), (6, 12), (15, 20), (25, 25), (28, None)]
    rows = [
        *(make_window("A", *pair) for pair in day_ranges),
        make_window("B", 1, 5),
        make_window("B", 5, 9),
    ]
    result = run("part_window_conflicts", part_master=rows)
    metric_columns = "windows invalid_windows overlap_days gap_days".split()
    assert collect_sorted_tuples(result, "part_base_num", *metric_columns) == [
        ("A", 6, 2, 5, 3)
    ]
