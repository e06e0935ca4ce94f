SELECT booked_plant AS plant,
    CASE
        WHEN event_day IS NULL THEN 'undated'
        WHEN event_day < DATE '2025-08-23' THEN 'before'
        WHEN event_day = DATE '2025-08-23' THEN 'on'
        ELSE 'after'
    END AS phase,
    count(*) AS txns,
    count(*) FILTER (budget_std IS NULL) AS unknown_unit,
    count(*) FILTER (budget_std > 3 * current_std) AS too_high,
    count(*) FILTER (3 * budget_std < current_std) AS too_low,
    sum(budget_std)::DOUBLE / (sum(current_std) FILTER (budget_std IS NOT NULL))::DOUBLE
        AS budget_ratio
FROM offered_messages JOIN hour_standards USING (message_no)
WHERE rule = '80' AND current_std > 0 AND as_decimal(unit_budgted_work_std_num) > 0
GROUP BY ALL
