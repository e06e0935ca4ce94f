SELECT id, txn_last_update_timestamp, df_bq_update_ts, quantity AS txn_qty,
    as_integer(part_four_wall_variance_qty) AS part_four_wall_variance_qty,
    as_integer(part_labor_hour_adj_qty) AS part_labor_hour_adj_qty,
    as_integer(s4_material_doc_year) AS s4_material_doc_year,
    as_integer(verification_cnt) AS verification_cnt,
    as_integer(verification_crct_cnt) AS verification_crct_cnt,
    as_decimal(cusinv_cost_amt) AS cusinv_cost_amt,
    price AS ep_cost_amt,
    as_decimal(le_cost_amt) AS le_cost_amt,
    as_decimal(po_unit_cost_amt) AS po_unit_cost_amt,
    as_decimal(tp_unit_cost_amt) AS tp_unit_cost_amt,
    as_date(disbursed_date) AS disbursed_date,
    as_date(rejected_date) AS rejected_date,
    as_date(price_last_changed_date_s4) AS price_last_changed_date_s4,
    as_timestamp(txn_timestamp_cdate) AS txn_timestamp_cdate
FROM keyed_messages
