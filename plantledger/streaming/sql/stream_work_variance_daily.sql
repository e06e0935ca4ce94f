SELECT booked_plant AS plant, event_day AS day, count(*) AS txns,
    sum((current_std - budget_std) * quantity) AS variance_hours
FROM newest_messages JOIN hour_standards USING (message_no)
WHERE rule LIKE '80%' AND quantity IS NOT NULL AND current_std IS NOT NULL AND budget_std <> 0
GROUP BY 1, 2
