"""Test reports and audits on small inputs against hand-calculated results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from plantledger.plans.summary import CostSummary
from plantledger.sources.published import VersionedTable
from plantledger.sources.schemas import (
    BUDGET_STANDARD,
    CURRENT_STANDARD,
    LOAD_TIME,
    VERSION_TIME,
)
from plantledger.sources.tables import read_ledger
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
    write_tables,
)


def test_cost_per_unit_uses_priced_rows_only(run):
    rows = [
        *[booking(1, qty=3, usd=9)] * 2,
        booking(2, qty=-2, usd=-8, day=date(2025, 5, 31)),
        booking(3, qty=None, usd=100),
        booking(4, qty=100),
        booking(5, qty=0, usd=7, day=None, plant=None),
    ]
    assert collect_sorted_tuples(run("kpi_cost_per_unit", txn_ledger=rows)) == [
        (None, "A", None, 1, 0, 0, 7, None),
        ("P1", "A", MAY, 5, 2, 4, 10, 2.5),
    ]


def test_work_variance_totals_include_unbudgeted_rows(run):
    def make_booking(qty, current, budget, **overrides):
        return booking(
            1,
            qty=qty,
            **{CURRENT_STANDARD: current, BUDGET_STANDARD: budget},
            **overrides,
        )

    rows = [
        make_booking(10, 3, 2),
        make_booking(-2, 1, 2),
        make_booking(4, 1, 0),
        make_booking(9, None, 5),
    ]
    rows.append(make_booking(1, 2, 0, day=JUNE))
    assert collect_sorted_tuples(
        run("kpi_work_standard_variance", txn_ledger=rows)
    ) == [
        ("P1", None, MAY, 32, 16, 16, 1.0, 1),
        ("P1", None, JUNE, 2, 0, 2, None, 1),
    ]


def test_scrap_and_adjustments_aggregate_into_separate_columns(run):
    rows = [
        booking(1, " 51\t", 2, usd=5),
        booking(2, "51", None, usd=1, part_labor_hour_adj_qty=4),
        booking(3, "51E", 3),
        booking(4, "58", -1, usd=-2, part_four_wall_variance_qty=-6),
        booking(5, "51e", 50, usd=50, part_four_wall_variance_qty=50),
        booking(6, "80", day=JUNE),
    ]
    result = run("kpi_scrap_and_adjustments", txn_ledger=rows)
    assert collect_sorted_tuples(result) == [
        ("P1", MAY, 2, 6, 3, 0, 0, 0, -1, -2, -6, 4)
    ]


def test_reconciliation_counts_missing_outdated_and_unconverted_messages(run):
    messages = [
        *[message(1, txn_qty="5", ep_currency_code="EUR")] * 2,
        message(2, txn_qty="2", txn_rule_code="34"),
        message(3, txn_qty="many", **version(None)),
        message(4, status="NEW"),
    ]
    result = run(
        "source_ledger_reconciliation",
        txn_messages=messages,
        txn_ledger=[booking(1, qty=4, day=JULY), booking(3, qty=7)],
        fx_rates=[{"cd_currency": "EUR", "dt_effective": JULY, "pc_us_ratio": "1.1"}],
    )
    assert collect_sorted_tuples(result) == [
        ("P1", MAY, 0, 0, 0, 0, 0, 0, 1, 7, -7),
        ("P1", JULY, 4, 3, 3, 1, 1, 2, 1, 4, -1),
    ]


def test_merge_key_conflict_requires_two_newer_events(run):
    months_by_id = {1: [6, 7], 2: [6, 7], 3: [5, 7, None], 4: [6, 6]}
    messages = [
        message(id, **version(month))
        for id in months_by_id
        for month in months_by_id[id]
    ]
    result = run(
        "merge_key_guard", txn_messages=messages, txn_ledger=[booking(2), booking(3)]
    )
    assert collect_sorted_tuples(result) == [
        (1, 2, utc(2025, 6, 1), utc(2025, 7, 1), "double_insert"),
        (2, 2, utc(2025, 6, 1), utc(2025, 7, 1), "conflict"),
        (3, 3, utc(2025, 5, 1), utc(2025, 7, 1), "harmless"),
    ]


def test_fifo_valuation_uses_latest_layers_and_caps_stock_at_layer_total(run):
    rows = [
        booking(1, "74", 10, price=1, day=APRIL),
        booking(2, "80", 5, price=2),
        booking(3, "74", 4, day=JUNE),
        booking(4, "64", 12),
        *(booking(5, "74", 2, price=3, part="B"), booking(6, "58", 50, part="B")),
        *(booking(7, "74", 2, price=3, part="C"), booking(8, "51", 3, part="C")),
    ]
    assert collect_sorted_tuples(run("fifo_stock_valuation", txn_ledger=rows)) == [
        ("P1", "A", 7, 6, 4, MAY),
        ("P1", "B", 2, 6, 0, MAY),
        ("P1", "C", 0, 0, 0, None),
    ]


def test_stock_aging_ignores_movements_after_as_of_date(run):
    rows = [
        booking(1, "74", 10, price=2, day=date(2024, 1, 1)),
        *(
            booking(2, "74", 1, price=5, day=JUNE - timedelta(age))
            for age in (30, 29, 0)
        ),
        booking(3, "74", 7, price=9, day=date(2025, 6, 2)),
        booking(4, "64", 10, day=date(2025, 9, 1)),
    ]
    assert collect_sorted_tuples(run("stock_aging", JUNE, txn_ledger=rows)) == [
        ("P1", 0, 1, 2, 10, 0),
        ("P1", 30, 1, 1, 5, 0),
        ("P1", 360, 1, 10, 20, 0),
    ]


def test_abc_classes_change_exactly_at_80_and_95_percent(run):
    cost_by_part = {"W": -80, "X": 10, "Y": 5, "Z": 5}
    rows = [booking(1, usd=usd, part=part) for part, usd in cost_by_part.items()]
    assert collect_sorted_tuples(
        run("part_abc_classes", txn_ledger=[*rows, booking(2, plant="P2")])
    ) == [
        ("P1", "W", 80, 1, "A", 0.8),
        ("P1", "X", 10, 2, "B", 0.9),
        ("P1", "Y", 5, 3, "B", 0.95),
        ("P1", "Z", 5, 4, "C", 1.0),
        ("P2", "A", 0, 1, "C", None),
    ]


def test_cost_variance_decomposes_into_price_volume_and_mix(run):
    rows = [
        *(booking(1, qty=3, usd=1, day=APRIL), booking(2, qty=6, usd=5)),
        *(booking(3, usd=4, day=APRIL, part="old"), booking(4, usd=11, part="new")),
        *(
            booking(5, qty=0, usd=99),
            booking(6, "74", usd=99),
            booking(7, usd=99, day=JULY),
        ),
    ]
    assert collect_sorted_tuples(run("price_volume_variance", txn_ledger=rows)) == [
        ("P1", MAY, Decimal("3.000000001"), Decimal("0.999999999"), 7, 11)
    ]


def test_rollforward_revalues_stock_and_carries_forward_inactive_parts(run):
    rows = [
        booking(1, "74", 10, price=2, day=APRIL),
        booking(2, "80", 4, price=5, day=APRIL, part="idle"),
        booking(3, "64", 3, price=2, day=JUNE),
        booking(4, "51", 1, day=JUNE),
        booking(5, "PC", None, price=3, day=JUNE),
    ]
    assert collect_sorted_tuples(run("inventory_rollforward", txn_ledger=rows)) == [
        ("P1", APRIL, 0, 20, 20, 0, 0, 0, 0, 40, 0),
        ("P1", JUNE, 40, 0, 0, -6, 0, 0, 4, 38, 1),
    ]


def test_merge_update_moves_cost_between_months(run):
    price_fields = {"ep_cost_amt": "4", "ep_currency_code": "USD"}
    result = run(
        "merge_cost_impact",
        txn_messages=[
            message(1, **price_fields),
            message(2, txn_qty="3", **price_fields),
        ],
        txn_ledger=[booking(1, usd=5)] * 2,
        fx_rates=[{"cd_currency": "USD", "dt_effective": MAY, "pc_us_ratio": "1"}],
    )
    assert collect_sorted_tuples(result) == [
        ("P1", MAY, 0, 0, 2, 10, 0, 0, -10),
        ("P1", JULY, 1, 12, 0, 0, 2, 8, 20),
    ]


def test_firm_resolution_transitively_links_names_within_one_edit_per_country(run):
    def make_site(code, name, country="DE"):
        return {
            "cd_supplr_site": code,
            "na_site_name": name,
            "cd_sp_country_code": country,
        }

    unmatched_sites = [
        make_site("D", "Müller AG", "AT"),
        make_site("E", "Müller GA"),
        make_site("F", "-"),
        make_site("G", ""),
    ]
    purchases = [("A", "74", 9), ("A ", "34", -2), ("C", "74", 1), ("C", "64", 5)]
    result = run(
        "supplier_firm_resolution",
        site_a=[
            make_site("A", "Müller AG"),
            make_site("B", "MULLER-AG", "de "),
            make_site("C", "Mullers AG"),
        ],
        site_b=unmatched_sites,
        txn_ledger=[
            booking(1, rule, usd=usd, gsdb_shipped_from_code=code)
            for code, rule, usd in purchases
        ],
    )
    expected_cluster = [("A", "A", 3, 7, 8), ("B", "A", 3, 0, 8), ("C", "A", 3, 1, 8)]
    assert collect_sorted_tuples(result) == [
        *expected_cluster,
        *((code, code, 1, 0, 0) for code in "DEFG"),
    ]


def test_summary_refresh_is_idempotent(spark, tmp_path):
    rows = [booking(1, qty=2, usd=6), booking(1, qty=4, usd=2, day=JUNE)]
    rows = read_ledger(spark, write_tables(tmp_path, txn_ledger=rows))
    changes = rows.selectExpr("*", "if(txn_qty = 2, -1, 1) AS sign")
    summary = CostSummary(spark, f"{tmp_path}/summary")
    summary.rebuild(rows.filter("txn_qty = 2"), version=1)
    for _ in range(2):
        summary.refresh(changes, since=1, version=2)
        assert collect_sorted_tuples(summary.read()) == [
            ("P1", "A", JUNE, 1, 0, 4, 2, 0.5, 1, 0)
        ]
    with pytest.raises(ValueError, match="version 2"):
        summary.refresh(changes, since=3, version=4)


def test_quarantine_records_row_key_for_each_unparseable_value(spark, run, tmp_path):
    messages = [message(7, txn_qty=" 1.5"), message(8, txn_qty=" ")]
    run("source_value_validation", str(tmp_path), txn_messages=messages)
    [(table, key, *column_and_value)] = collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/quarantine").read()
    )
    assert (table, *column_and_value) == ("txn_messages", "txn_qty", " 1.5")
    key = json.loads(key)
    assert key["id"] == 7 and key[VERSION_TIME].startswith("2025-07-01T08:00:00")
    assert key[LOAD_TIME].startswith("2025-07-01T09:00:00")


def test_exceptions_table_lists_every_failed_check_per_row(spark, run, tmp_path):
    hierarchy_fields = {"hiermstr_plant_name": "North"}
    rows = [
        booking(1, qty=2, price=3, usd=6, **hierarchy_fields),
        *[booking(2, **hierarchy_fields)] * 2,
        booking(3, qty=2, price=3, usd=7, day=None),
    ]
    run("ledger_integrity_checks", str(tmp_path), txn_ledger=rows)
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/exceptions").read()
    ) == [
        *[(2, "repeated_id")] * 2,
        *(
            (3, check)
            for check in ("extended_cost_usd", "no_event_date", "no_hierarchy")
        ),
    ]
