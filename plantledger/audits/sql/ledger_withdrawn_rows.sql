WITH newest AS (
    SELECT DISTINCT ON (id) * FROM keyed_messages
    ORDER BY txn_last_update_timestamp DESC, df_bq_update_ts DESC
)
SELECT l.id, l.plant, l.txn_qty, l.extended_actual_cost_usd,
    l.txn_last_update_timestamp AS ledger_ts, m.txn_last_update_timestamp AS withdrawn_at,
    trimmed(m.status) AS message_status
FROM txn_ledger l JOIN newest m ON m.id = l.id
WHERE NOT m.is_accepted AND m.txn_last_update_timestamp > l.txn_last_update_timestamp
