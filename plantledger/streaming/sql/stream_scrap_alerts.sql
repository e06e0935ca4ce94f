WITH bookings AS (
    SELECT DISTINCT id, timezone('UTC', txn_last_update_timestamp) AS booked_at,
        booked_plant AS plant, rule
    FROM accepted_messages WHERE rule LIKE '80%' OR rule LIKE '51%'
), windowed AS (
    SELECT plant, rule,
        time_bucket(INTERVAL 6 HOUR, booked_at) - to_hours(unnest([0, 6, 12, 18])) AS starts
    FROM bookings WHERE COLUMNS(*) IS NOT NULL
)
SELECT plant, timezone('UTC', starts) AS window_start,
    count(*) FILTER (rule LIKE '51%') AS scrap_bookings,
    count(*) FILTER (rule LIKE '80%') AS production_bookings,
    scrap_bookings >= 3 AND 4 * scrap_bookings > count(*) AS alert
FROM windowed GROUP BY plant, starts HAVING scrap_bookings > 0
