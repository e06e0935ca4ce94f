"""Test the business rules on handwritten cases. The malformed strings are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from plantledger.plans import queries
from plantledger.rules.messages import current_transactions, rejection_reason
from plantledger.sources.schemas import (
    BUDGET_STANDARD,
    COST_USD,
    EVENT_DATE,
    LOAD_TIME,
    VERSION_TIME,
)
from plantledger.sources.tables import read_messages
from tests.support import message, collect_sorted_tuples, utc, write_tables

SNAPSHOT_DATE = date(2025, 10, 1)


def run_query_cases(spark, data_dir, query, cases, *columns, **master_data):
    """Run the query on one message per case and return the selected columns in case order."""
    messages = [
        message(case_id, **overrides) for case_id, overrides in enumerate(cases)
    ]
    result_df = query(
        spark, write_tables(data_dir, txn_messages=messages, **master_data)
    )
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in collect_sorted_tuples(result_df, "id", *columns)
    ]


def test_rejection_reason_reports_first_failed_check(spark, tmp_path):
    def read_with_rejection_reason(spark, source_dir):
        return read_messages(spark, source_dir).withColumn("reason", rejection_reason())

    cases = [
        {"status": " PROCESSED\t", "txn_rule_code": " 64C"},
        {"status": "processed", "source_business_date": None},
        {"status": None},
        {"source_business_date": None, "txn_rule_code": "99"},
        {"txn_rule_code": None},
    ]
    expected = [None, "wrong_status", "wrong_status", "no_business_date", "other_rule"]
    assert (
        run_query_cases(spark, tmp_path, read_with_rejection_reason, cases, "reason")
        == expected
    )


def test_current_transactions_deduplicates_events_and_keeps_latest_per_id(
    spark, tmp_path
):
    later_load = {LOAD_TIME: utc(2025, 7, 2)}
    messages = [
        message(1),
        message(1, **later_load, part_base_num=" B1\0", txn_qty="respelled"),
        message(2, txn_qty="newest version"),
        message(2, **later_load, **{VERSION_TIME: utc(2025, 6, 30)}),
        message(2, **later_load, **{VERSION_TIME: None}),
        message(3),
        message(4, object_storage_id="file-3 ", txn_qty="resent"),
    ]
    source_dir = write_tables(tmp_path, txn_messages=messages * 2)
    assert collect_sorted_tuples(
        current_transactions(read_messages(spark, source_dir)), "id", "txn_qty"
    ) == [
        (1, "respelled"),
        (2, "newest version"),
        (4, "resent"),
    ]


def test_plant_and_ship_from_site_are_swapped_only_for_shipments(spark, tmp_path):
    sites = {"plant": " TO ", "gsdb_shipped_from_code": " FROM "}
    cases = [{**sites, "txn_rule_code": rule} for rule in (" 64 ", "64C", None)]
    cases.append({"plant": "\0", "gsdb_shipped_from_code": "\0", "txn_rule_code": "64"})
    actual = run_query_cases(spark, tmp_path, queries.txn_clean_fields, cases, *sites)
    assert actual == [("FROM", "TO"), ("TO", "FROM"), ("TO", "FROM"), (None, "\0")]


def test_budget_standard_changes_unit_at_cutover(spark, tmp_path):
    cutover = date(2025, 8, 23)
    before = cutover - timedelta(days=1)
    after = cutover + timedelta(days=1)
    expected = {
        ("80", before, after, "25"): Decimal("2.5"),
        ("80", None, after, "25"): Decimal("2.5"),
        ("80", cutover, before, "25"): 7,
        ("80", cutover, None, "25"): 7,
        ("80", cutover, cutover, "25"): Decimal("2.5"),
        ("80", cutover, after, "25"): 25,
        ("80", after, cutover, "25"): 25,
        ("80", after, None, "25"): 25,
        ("80E", after, after, "25"): Decimal("2.5"),
        ("80", after, after, "0"): 7,
        ("80", before, before, "0.000000004"): 7,
    }
    columns = ("txn_rule_code", EVENT_DATE, "receipt_date", BUDGET_STANDARD)
    cases = [
        *(dict(zip(columns, case)) for case in expected),
        {"plant": "without analyst"},
    ]
    analysts = [{"cd_plant": "P1", "no_part_base": "B1", "qt_unt_bws_cur": Decimal(7)}]
    actual = run_query_cases(
        spark,
        tmp_path,
        queries.txn_work_standards,
        cases,
        BUDGET_STANDARD,
        cycle_analyst=analysts,
    )
    assert actual == [*expected.values(), 0]


def test_usd_cost_uses_effective_fx_rate_and_rounds_unit_price_first(spark, tmp_path):
    quotes = [
        (1, "0.918273645"),
        (4, "2"),
        (4, "3"),
        (4, None),
        (6, "n/a"),
        (8, "1e28"),
    ]
    rates = [
        {
            "cd_currency": " EUR",
            "dt_effective": date(2025, 7, day),
            "pc_us_ratio": ratio,
        }
        for day, ratio in quotes
    ]
    return_txn = {
        "txn_rule_code": "34",
        "txn_qty": "1000",
        "ep_cost_amt": "12.345678901",
    }
    days = [date(2025, 7, 3), date(2025, 7, 4), date(2025, 7, 7), date(2025, 7, 9)]
    days += [date(2025, 6, 30), date(9999, 12, 31), None]
    cases = [
        {**return_txn, "ep_currency_code": "EUR ", EVENT_DATE: day} for day in days
    ]
    cases += [{**return_txn, "ep_currency_code": code} for code in ("eur", "USD", None)]
    actual = run_query_cases(
        spark, tmp_path, queries.txn_usd_costs, cases, COST_USD, fx_rates=rates
    )
    assert actual == [Decimal("-11336.711564"), Decimal("-37037.036703"), *[None] * 8]


def test_part_lookup_falls_back_to_first_valid_message_date(spark, tmp_path):
    part_versions = [
        ("at any site", date(2020, 1, 1), date(9999, 12, 31), SNAPSHOT_DATE),
        ("in July", date(2025, 7, 1), date(2025, 8, 1), SNAPSHOT_DATE),
        ("outdated", date(2025, 7, 1), date(9999, 12, 31), date(2025, 9, 1)),
    ]
    columns = (
        "part_desc",
        "effective_in_date",
        "effective_out_date",
        "df_row_created_date",
    )
    part_key = {
        "gsdb_site_code": "P9",
        "part_base_num": "B1",
        "part_suffix_num": "NULL",
    }
    cases = [
        {EVENT_DATE: date(2025, 7, 1)},
        {EVENT_DATE: date(2025, 8, 1)},
        {EVENT_DATE: None, "txn_timestamp_cdate": "2019-1-1"},
        {EVENT_DATE: None, "txn_timestamp_cdate": "2019-01-01-00.00.00"},
        {EVENT_DATE: None, VERSION_TIME: None},
    ]
    parts = [part_key | dict(zip(columns, values)) for values in part_versions]
    actual = run_query_cases(
        spark, tmp_path, queries.txn_part_lookup, cases, "part_desc", part_master=parts
    )
    assert actual == ["in July", "at any site", None, "in July", "at any site"]


def test_work_center_overrides_department_attributes_per_column(spark, tmp_path):
    common_fields = {"gsdb": "P1", "audit_create_date": SNAPSHOT_DATE}
    department = {
        "scrap_dept_cmms": "7",
        "universal_id": "1",
        "zone_process_coach": "coach",
    }
    work_center = {
        "department_cmms": "0007",
        "work_center_cmms": "W",
        "universal_id": "2",
    }
    cases = [
        {"cmms_dept_code": "07", "work_center_num": name} for name in ("W", None)
    ] + [{}]
    actual = run_query_cases(
        spark,
        tmp_path,
        queries.txn_department_attributes,
        cases,
        "hierplt_universal_id",
        "hierplt_zone_process_coach",
        plant_dept=[common_fields | department, common_fields | {"universal_id": "3"}],
        workcenter=[common_fields | work_center],
    )
    assert actual == [("0000000002", "coach"), ("0000000001", "coach"), (None, None)]
