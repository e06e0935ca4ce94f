SELECT DISTINCT
    trimmed(gsdb_site_code) AS gsdb_site_code, trimmed(part_num) AS part_num,
    cleaned(part_prefix_num) AS part_prefix_num, cleaned(part_base_num) AS part_base_num,
    cleaned(part_suffix_num) AS part_suffix_num, cleaned(part_control_num) AS part_control_num,
    trimmed(part_desc) AS part_desc, effective_in_date, effective_out_date
FROM part_master
QUALIFY df_row_created_date = max(df_row_created_date) OVER ()
