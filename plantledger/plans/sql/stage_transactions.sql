SELECT id, txn_last_update_timestamp, df_bq_update_ts,
    prefix AS part_prefix_num_clean, base AS part_base_num_clean,
    suffix AS part_suffix_num_clean, control AS part_control_num_clean,
    booked_plant AS effective_plant_key, booked_dept AS effective_dept_key,
    booked_center AS work_center_num_clean
FROM accepted_messages
QUALIFY row_number() OVER (
    PARTITION BY file_id, txn_last_update_timestamp, rule,
        part_prefix_num, part_base_num, part_suffix_num, part_control_num
    ORDER BY df_bq_update_ts DESC, id DESC
) = 1
