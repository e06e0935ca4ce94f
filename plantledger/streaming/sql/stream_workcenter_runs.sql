WITH bookings AS (
    SELECT DISTINCT id, txn_last_update_timestamp AS booked_at, booked_plant AS plant,
        cleaned(work_center_num) AS work_center
    FROM accepted_messages WHERE rule LIKE '80%'
), flagged AS (
    SELECT *, booked_at - INTERVAL 30 MINUTE
        > lag(booked_at) OVER (PARTITION BY plant, work_center ORDER BY booked_at) AS after_gap
    FROM bookings WHERE COLUMNS(*) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY plant, work_center ORDER BY booked_at)
        AS run
    FROM flagged
)
SELECT plant, work_center, min(booked_at) AS started_at, max(booked_at) AS ended_at,
    count(*) AS bookings
FROM numbered GROUP BY plant, work_center, run
