WITH dated AS (
    SELECT dense_rank() OVER (ORDER BY df_row_created_date DESC) AS age,
        trimmed(gsdb_site_code) AS site,
        cleaned(part_prefix_num) AS part_prefix_num, cleaned(part_base_num) AS part_base_num,
        cleaned(part_suffix_num) AS part_suffix_num, cleaned(part_control_num) AS part_control_num,
        effective_in_date, effective_out_date AS ends, trimmed(part_desc) AS text
    FROM part_master WHERE df_row_created_date IS NOT NULL
), compared AS (
    SELECT * EXCLUDE (age, ends, text),
        CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'changed' END
            AS change,
        max(ends) FILTER (age = 2) AS old_out_date,
        max(ends) FILTER (age = 1) AS new_out_date,
        first(text ORDER BY ends DESC, text DESC) FILTER (age = 2) AS old_desc,
        first(text ORDER BY ends DESC, text DESC) FILTER (age = 1) AS new_desc
    FROM dated WHERE age <= 2 GROUP BY ALL
)
SELECT * FROM compared
WHERE change <> 'changed'
    OR old_out_date IS DISTINCT FROM new_out_date OR old_desc IS DISTINCT FROM new_desc
