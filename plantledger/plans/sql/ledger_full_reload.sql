-- Each offered message, with the result of every single step of the load joined to it.
WITH steps AS (
    SELECT DISTINCT * FROM txn_clean_fields
    UNION ALL BY NAME SELECT DISTINCT * FROM txn_typed_values
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (as_of_date, effective_in_date) FROM txn_part_lookup
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (analyst_std) FROM txn_cycle_analyst
    UNION ALL BY NAME SELECT DISTINCT * FROM txn_work_standards
    UNION ALL BY NAME SELECT DISTINCT * FROM txn_usd_costs
    UNION ALL BY NAME SELECT DISTINCT * FROM txn_site_country
    UNION ALL BY NAME SELECT DISTINCT * FROM txn_plant_attributes
    UNION ALL BY NAME SELECT DISTINCT * FROM txn_department_attributes
), computed AS (
    SELECT id, txn_last_update_timestamp, df_bq_update_ts,
        max(COLUMNS(* EXCLUDE (id, txn_last_update_timestamp, df_bq_update_ts)))
    FROM steps GROUP BY id, txn_last_update_timestamp, df_bq_update_ts
), as_sent AS (
    SELECT DISTINCT * EXCLUDE (
        plant, gsdb_shipped_from_code, cmms_dept_code, work_center_num,
        part_prefix_num, part_base_num, part_suffix_num, part_control_num,
        ref_part_prefix_num, ref_part_base_num, ref_part_suffix_num, ref_part_control_num,
        txn_qty, part_four_wall_variance_qty, part_labor_hour_adj_qty, s4_material_doc_year,
        verification_cnt, verification_crct_cnt,
        cusinv_cost_amt, ep_cost_amt, le_cost_amt, po_unit_cost_amt, tp_unit_cost_amt,
        unit_current_work_std_num, unit_budgted_work_std_num,
        disbursed_date, rejected_date, price_last_changed_date_s4, txn_timestamp_cdate
    )
    FROM txn_messages
)
SELECT s.* EXCLUDE (df_bq_update_ts), c.* EXCLUDE (id, txn_last_update_timestamp, df_bq_update_ts),
    TIMESTAMPTZ '2025-10-02 02:00:00Z' AS ledger_updt_ts
FROM offered_messages o
JOIN as_sent s ON s.id = o.id AND s.df_bq_update_ts = o.df_bq_update_ts
    AND s.txn_last_update_timestamp IS NOT DISTINCT FROM o.txn_last_update_timestamp
JOIN computed c ON c.id = o.id AND c.df_bq_update_ts = o.df_bq_update_ts
    AND c.txn_last_update_timestamp IS NOT DISTINCT FROM o.txn_last_update_timestamp
