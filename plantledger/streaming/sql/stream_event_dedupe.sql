SELECT file_id AS object_storage_id, txn_last_update_timestamp,
    prefix AS part_prefix_num, base AS part_base_num,
    suffix AS part_suffix_num, control AS part_control_num,
    rule, id, df_bq_update_ts, booked_plant AS plant, quantity AS txn_qty
FROM last_deliveries
