WITH conflicts AS (
    SELECT l.id
    FROM (SELECT DISTINCT id, txn_last_update_timestamp FROM txn_ledger) l
    JOIN last_deliveries e
        ON e.id = l.id AND e.txn_last_update_timestamp > l.txn_last_update_timestamp
    GROUP BY l.id, l.txn_last_update_timestamp HAVING count(*) >= 2
)
SELECT id, count(*) AS events,
    min(txn_last_update_timestamp) AS first_ts, max(txn_last_update_timestamp) AS last_ts,
    CASE
        WHEN id NOT IN (SELECT id FROM txn_ledger) THEN 'double_insert'
        WHEN id IN (SELECT id FROM conflicts) THEN 'conflict'
        ELSE 'harmless'
    END AS outcome
FROM last_deliveries GROUP BY id HAVING count(*) >= 2
