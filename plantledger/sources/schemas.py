"""Column names and schemas for the source tables and the ledger."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VERSION_TIME = "txn_last_update_timestamp"
LOAD_TIME = "df_bq_update_ts"
WRITE_TIME = "ledger_updt_ts"
EVENT_DATE = "business_event_effective_date"
LOCAL_COST = "extended_actual_cost"
COST_USD = "extended_actual_cost_usd"
CURRENT_STANDARD = "unit_current_work_std_num"
BUDGET_STANDARD = "unit_budgted_work_std_num"

# Messages that match on these three columns are duplicates of the same delivery.
DELIVERY_KEY = ("id", VERSION_TIME, LOAD_TIME)

PART_FIELDS = (
    "part_prefix_num",
    "part_base_num",
    "part_suffix_num",
    "part_control_num",
)
REF_PART_FIELDS = tuple(f"ref_{field}" for field in PART_FIELDS)
ANALYST_PART_FIELDS = (
    "no_part_prefix",
    "no_part_base",
    "no_part_suffix",
    "no_part_control",
)


class Price(NamedTuple):
    """A unit price type and the names of its amount and currency columns."""

    kind: str
    amount: str
    currency: str

    @property
    def usd(self) -> str:
        return f"{self.amount}_usd"

    @property
    def rate(self) -> str:
        return f"{self.kind}_rate"


ACTUAL_PRICE = Price("ep", "ep_cost_amt", "ep_currency_code")

# Customs, actual, legal entity, purchase order and transfer price.
PRICES = (
    Price("cusinv", "cusinv_cost_amt", "cusinv_currency_code"),
    ACTUAL_PRICE,
    Price("le", "le_cost_amt", "le_currency_code"),
    Price("po", "po_unit_cost_amt", "po_currency_code"),
    Price("tp", "tp_unit_cost_amt", "tp_currency_code"),
)

# Message columns that arrive as strings and are stored as integers or dates.
INTEGER_FIELDS = (
    "txn_qty",
    "part_four_wall_variance_qty",
    "part_labor_hour_adj_qty",
    "s4_material_doc_year",
    "verification_cnt",
    "verification_crct_cnt",
)
DATE_FIELDS = ("disbursed_date", "rejected_date", "price_last_changed_date_s4")

# String columns that pass through from the message to the ledger.
CARRIED_FIELDS = tuple("""
    adv_shipping_notice_num area_code authorization_num bill_of_lading_cnum burden_dept_num
    business_unit carrier_code cmms_division_code cmms_userid conveyance_num correction_ind
    correction_reason_code count_point_flag created_by created_ts cust_part_num dealer_id
    delivery_terms_code die_tryout_part_ind end_item_group_code engineering_change_cnum
    eod_missed_flag eod_recon_flag follow_up_analyst_code free_on_board_term_code freight_bill_num
    freight_payment_term_code gsdb_actual_receipt_loc_code gsdb_alter_shipped_to_code
    gsdb_customer_location_code gsdb_sold_to_code handling_charge_num ics_cust_type_code
    inbound_freight_auth_num inbound_transit_mode_code interface_id lift_tag_cnum order_group_cnum
    original_lift_tag_cnum outbound_transit_mode_code packing_slip_cnum pallet_charge_num
    part_status_code part_type_code part_weight_num partner_asn_num payment_ind
    premium_freight_code product_group_code pur_order_intercompany_bu_code quality_reject_code
    reason_code received_from_warehouse_code request_for_shipper_rqstor_id rough_piece_weight_num
    s4_material_doc_number s4_plant s4_posting_date s4_production_order_number scrap_rate_num
    scrap_tag_cnum shift_code shipment_date shipment_type_code shipper_cnum sold_to_vat_cnum
    substitute_part_ind tolerance_ind txn_supplier_type_code uom_code updated_by updated_ts
    verification_crct_desc work_order_num
    """.split())

SITE_ATTRIBUTES = ("na_site_name", "cd_sp_country_code")

# Plant and department attributes. Deduplication compares conflicting rows in this column order.
PLANT_ATTRIBUTES = (
    "oploc",
    "plant_name",
    "plant_code",
    "plant_subcode",
    "plant_type",
    "division_display_name",
    "unit_type",
    "region",
    "currency",
    "dom",
    "skilled_team",
    "profit_center",
)
DEPARTMENT_ATTRIBUTES = (
    "universal_id",
    "direct_indirect",
    "team_team_leader_level",
    "zone_process_coach",
    "area",
    "department",
    "global_common_area",
    "paypoint_department",
    "plant_subcode",
    "plant_code",
    "oploc",
    "timekeeping_system",
    "timekeeping_department",
    "scrap_dept_cmms",
    "crib_dept_cpars",
    "ierp_department_sap",
    "pos_aurora",
    "fab_card",
    "maximo",
    "fis_assembly_paypoint",
    "pto_volumes_workcenter_cmms",
    "ngavs_paypoint",
)

# The ledger column that stores each attribute.
PLANT_COLUMNS = {name: f"hiermstr_{name}" for name in PLANT_ATTRIBUTES}
DEPARTMENT_COLUMNS = {name: f"hierplt_{name}" for name in DEPARTMENT_ATTRIBUTES}
SITE_COLUMNS = (*SITE_ATTRIBUTES, "iso_cntry_alpha_three_cd", "iso3_country_std")

_AMOUNT_TYPE = DecimalType(38, 9)


def _typed_fields(names: Iterable[str], data_type: DataType) -> dict[str, DataType]:
    return dict.fromkeys(names, data_type)


def _string_fields(*names: str) -> dict[str, DataType]:
    return _typed_fields(names, StringType())


def _build_schema(
    leading_fields: Mapping[str, DataType],
    fields_to_sort: Mapping[str, DataType] | None = None,
) -> StructType:
    columns = [*leading_fields.items(), *sorted((fields_to_sort or {}).items())]
    return StructType([StructField(name, data_type) for name, data_type in columns])


_MESSAGE_LEADING_FIELDS = {
    "id": LongType(),
    "object_storage_id": StringType(),
    VERSION_TIME: TimestampType(),
    LOAD_TIME: TimestampType(),
    "status": StringType(),
    "txn_rule_code": StringType(),
    "source_business_date": DateType(),
    EVENT_DATE: DateType(),
    "plant": StringType(),
}
_SHARED_FIELDS = {
    **_string_fields(*CARRIED_FIELDS, *PART_FIELDS, *REF_PART_FIELDS),
    **_string_fields("gsdb_shipped_from_code", "cmms_dept_code", "work_center_num"),
    **_string_fields(*(price.currency for price in PRICES)),
    "receipt_date": DateType(),
}
_PARSED_FIELDS = {
    **_typed_fields(INTEGER_FIELDS, LongType()),
    **_typed_fields([price.amount for price in PRICES], _AMOUNT_TYPE),
    **_typed_fields([CURRENT_STANDARD, BUDGET_STANDARD], _AMOUNT_TYPE),
    **_typed_fields(DATE_FIELDS, DateType()),
    "txn_timestamp_cdate": TimestampType(),
}
_LEDGER_ONLY_FIELDS = {
    **_typed_fields(
        [*(price.usd for price in PRICES), LOCAL_COST, COST_USD], _AMOUNT_TYPE
    ),
    **_string_fields("part_num", "part_desc", "cycle_check_analyst", *SITE_COLUMNS),
    **_string_fields(*PLANT_COLUMNS.values(), *DEPARTMENT_COLUMNS.values()),
    WRITE_TIME: TimestampType(),
}

MESSAGE_SCHEMA = _build_schema(
    _MESSAGE_LEADING_FIELDS, _SHARED_FIELDS | _string_fields(*_PARSED_FIELDS)
)
LEDGER_SCHEMA = _build_schema(
    {
        name: data_type
        for name, data_type in _MESSAGE_LEADING_FIELDS.items()
        if name != LOAD_TIME
    },
    _SHARED_FIELDS | _PARSED_FIELDS | _LEDGER_ONLY_FIELDS,
)

_SITE_SCHEMA = _build_schema(_string_fields("cd_supplr_site", *SITE_ATTRIBUTES))
_SNAPSHOT_DATE_FIELD = {"audit_create_date": DateType()}

SCHEMAS = {
    "txn_messages": MESSAGE_SCHEMA,
    "txn_ledger": LEDGER_SCHEMA,
    "part_master": _build_schema(
        _string_fields("gsdb_site_code", "part_num", *PART_FIELDS, "part_desc")
        | _typed_fields(
            ["effective_in_date", "effective_out_date", "df_row_created_date"],
            DateType(),
        )
    ),
    "cycle_analyst": _build_schema(
        _string_fields("cd_plant", *ANALYST_PART_FIELDS, "cd_cycle_chk_anal")
        | {"qt_unt_bws_cur": _AMOUNT_TYPE}
    ),
    "fx_rates": _build_schema(
        {
            "cd_currency": StringType(),
            "dt_effective": DateType(),
            "pc_us_ratio": StringType(),
        }
    ),
    "site_a": _SITE_SCHEMA,
    "site_b": _SITE_SCHEMA,
    "iso_country": _build_schema(
        _string_fields("iso_cntry_alpha_two_cd", "iso_cntry_alpha_three_cd")
    ),
    "plant_master": _build_schema(
        _string_fields("gsdb", *PLANT_ATTRIBUTES) | _SNAPSHOT_DATE_FIELD
    ),
    "plant_dept": _build_schema(
        _string_fields("gsdb", *DEPARTMENT_ATTRIBUTES) | _SNAPSHOT_DATE_FIELD
    ),
    "workcenter": _build_schema(
        _string_fields(
            "gsdb",
            "department_cmms",
            "work_center_cmms",
            "universal_id",
            "zone_process_coach",
        )
        | _string_fields(
            "workcenter_name", "part_base_num", "part_prefix_num", "part_suffix_num"
        )
        | _SNAPSHOT_DATE_FIELD
    ),
}
