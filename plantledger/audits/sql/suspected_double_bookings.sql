WITH bookings AS (
    SELECT DISTINCT id, txn_last_update_timestamp AS booked_at, plant, part_num, rule, txn_qty
    FROM ledger_entries WHERE txn_qty <> 0
)
SELECT *, lag(id) OVER alike AS earlier_id, lag(booked_at) OVER alike AS earlier_at
FROM bookings
WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (PARTITION BY plant, part_num, rule, txn_qty ORDER BY booked_at, id)
QUALIFY earlier_id <> id AND booked_at <= earlier_at + INTERVAL 300 SECOND
