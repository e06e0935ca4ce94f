SELECT plant, cmms_dept_code, month,
    sum(unit_current_work_std_num * txn_qty) AS current_hours,
    sum(unit_budgted_work_std_num * txn_qty) AS budget_hours,
    current_hours - budget_hours AS variance_hours,
    variance_hours::DOUBLE / nullif(budget_hours, 0) AS variance_ratio,
    count(*) FILTER (unit_budgted_work_std_num = 0) AS unbudgeted_rows
FROM ledger_entries
WHERE txn_qty IS NOT NULL
    AND unit_current_work_std_num IS NOT NULL AND unit_budgted_work_std_num IS NOT NULL
GROUP BY plant, cmms_dept_code, month
