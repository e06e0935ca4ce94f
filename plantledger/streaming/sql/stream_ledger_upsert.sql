WITH written AS (
    SELECT id, txn_last_update_timestamp, booked_plant AS plant, quantity AS txn_qty,
        price_usd AS ep_cost_amt_usd
    FROM newest_messages
)
SELECT id, 'inserted' AS action, * EXCLUDE (id) FROM written ANTI JOIN txn_ledger USING (id)
UNION ALL
SELECT w.id, 'updated', w.* EXCLUDE (id)
FROM written w
JOIN txn_ledger l ON l.id = w.id AND l.txn_last_update_timestamp < w.txn_last_update_timestamp
UNION ALL
SELECT id, 'kept', txn_last_update_timestamp, plant, txn_qty, ep_cost_amt_usd
FROM txn_ledger l
ANTI JOIN written w ON l.id = w.id AND l.txn_last_update_timestamp < w.txn_last_update_timestamp
