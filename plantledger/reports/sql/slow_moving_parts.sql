SELECT p.gsdb_site_code AS plant,
    p.part_prefix_num, p.part_base_num, p.part_suffix_num, p.part_control_num,
    max(l.day) AS last_moved_on, (DATE '2025-06-01' - max(l.day))::INTEGER AS idle_days
FROM stage_part_master p
LEFT JOIN ledger_entries l
    ON l.plant = p.gsdb_site_code AND l.day < DATE '2025-06-01' AND l.txn_qty <> 0
    AND l.part_prefix_num IS NOT DISTINCT FROM p.part_prefix_num
    AND l.part_base_num IS NOT DISTINCT FROM p.part_base_num
    AND l.part_suffix_num IS NOT DISTINCT FROM p.part_suffix_num
    AND l.part_control_num IS NOT DISTINCT FROM p.part_control_num
WHERE p.gsdb_site_code IS NOT NULL
    AND effective_in_date <= DATE '2025-06-01' AND DATE '2025-06-01' < effective_out_date
GROUP BY ALL HAVING idle_days IS NULL OR idle_days >= 90
