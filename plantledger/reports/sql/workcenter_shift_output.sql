SELECT plant, cmms_dept_code, work_center_num, cleaned(shift_code) AS shift, month,
    ifnull(sum(txn_qty) FILTER (is_production), 0)::BIGINT AS made_qty,
    ifnull(sum(txn_qty) FILTER (is_scrap), 0)::BIGINT AS scrap_qty,
    ifnull(sum(unit_budgted_work_std_num * txn_qty) FILTER (is_production), 0) AS earned_hours,
    scrap_qty / nullif(made_qty + scrap_qty, 0) AS scrap_rate
FROM ledger_entries WHERE is_production OR is_scrap
GROUP BY 1, 2, 3, 4, 5
