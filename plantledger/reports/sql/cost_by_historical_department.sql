WITH dated AS (
    SELECT *, (SELECT max(audit_create_date) FROM plant_dept WHERE audit_create_date <= event_day)
        AS snapshot
    FROM offered_messages
), placed AS (
    SELECT booked_plant, trimmed(d.area) AS then_area, trimmed(d.zone_process_coach) AS coach,
        price_currency, price * quantity AS amount
    FROM dated
    LEFT JOIN plant_dept d
        ON d.audit_create_date = snapshot AND trimmed(d.gsdb) = nullif(booked_plant, '')
        AND padded(d.scrap_dept_cmms) = nullif(padded(cmms_dept_code), '')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY then_area DESC, coach DESC) = 1
)
SELECT booked_plant AS plant, then_area AS area, coach, price_currency AS currency,
    count(*) AS txn_rows, ifnull(sum(amount), 0) AS cost
FROM placed GROUP BY ALL
