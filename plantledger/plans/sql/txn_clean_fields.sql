SELECT id, txn_last_update_timestamp, df_bq_update_ts, booked_plant AS plant,
    if(rule = '64', trimmed(m.plant), tidied(gsdb_shipped_from_code)) AS gsdb_shipped_from_code,
    booked_dept AS cmms_dept_code, booked_center AS work_center_num,
    prefix AS part_prefix_num, base AS part_base_num,
    suffix AS part_suffix_num, control AS part_control_num,
    concat(prefix, '-', base, '-', suffix) AS part_num,
    tidied(ref_part_prefix_num) AS ref_part_prefix_num,
    tidied(ref_part_base_num) AS ref_part_base_num,
    tidied(ref_part_suffix_num) AS ref_part_suffix_num,
    tidied(ref_part_control_num) AS ref_part_control_num
FROM keyed_messages m
