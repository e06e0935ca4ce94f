-- Each message's own work standards in hours.
SELECT message_no,
    CAST(as_decimal(unit_current_work_std_num) * 0.1 AS DECIMAL(38, 9)) AS current_std,
    CASE
        WHEN rule IS DISTINCT FROM '80' THEN 0.1
        WHEN event_day IS NULL OR event_day < DATE '2025-08-23' THEN 0.1
        WHEN event_day > DATE '2025-08-23' OR receipt_date > DATE '2025-08-23' THEN 1.0
        WHEN receipt_date = DATE '2025-08-23' THEN 0.1
    END AS budget_unit,
    CAST(as_decimal(unit_budgted_work_std_num) * budget_unit AS DECIMAL(38, 9)) AS budget_std
FROM keyed_messages
