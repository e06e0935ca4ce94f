SELECT o.id, o.txn_last_update_timestamp AS source_ts, count(l.id) AS ledger_rows,
    max(l.txn_last_update_timestamp) AS ledger_ts,
    count(*) FILTER (l.txn_last_update_timestamp < o.txn_last_update_timestamp) AS rows_to_update,
    CASE
        WHEN ledger_rows = 0 THEN 'insert'
        WHEN rows_to_update > 0 THEN 'update'
        WHEN source_ts IS NULL OR ledger_ts IS NULL THEN 'skip_undated'
        WHEN source_ts = ledger_ts THEN 'skip_equal'
        ELSE 'skip_older'
    END AS action
FROM offered_messages o LEFT JOIN txn_ledger l ON l.id = o.id
GROUP BY o.id, o.txn_last_update_timestamp
