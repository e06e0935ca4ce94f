WITH spans AS (
    SELECT DISTINCT
        struct_pack(site := gsdb_site_code, part_prefix_num, part_base_num, part_suffix_num,
                    part_control_num) AS key,
        effective_in_date AS starts, effective_out_date AS ends,
        ifnull(starts < ends, false) AS is_valid
    FROM stage_part_master
), bounds AS (
    SELECT DISTINCT key, unnest([starts, ends]) AS day FROM spans WHERE is_valid
), stretches AS (
    SELECT key, lead(day) OVER (PARTITION BY key ORDER BY day) - day AS days,
        (SELECT count(*) FROM spans s
         WHERE s.key IS NOT DISTINCT FROM b.key AND starts <= day AND day < ends) AS covers
    FROM bounds b
), totals AS (
    SELECT key, count(is_valid) AS windows, count(*) FILTER (NOT is_valid) AS invalid_windows,
        ifnull(sum(days) FILTER (covers > 1), 0)::BIGINT AS overlap_days,
        ifnull(sum(days) FILTER (covers = 0), 0)::BIGINT AS gap_days
    FROM (SELECT * FROM spans UNION ALL BY NAME SELECT * FROM stretches)
    GROUP BY key
)
SELECT key.*, * EXCLUDE (key) FROM totals WHERE invalid_windows + overlap_days + gap_days > 0
