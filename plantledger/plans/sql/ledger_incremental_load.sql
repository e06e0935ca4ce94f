WITH written AS (
    SELECT id, txn_last_update_timestamp, booked_plant AS plant,
        concat(prefix, '-', base, '-', suffix) AS part_num, quantity AS txn_qty,
        CAST(price * pc_us_ratio AS DECIMAL(38, 9)) AS ep_cost_amt_usd,
        ep_cost_amt_usd * quantity AS extended_actual_cost_usd,
        TIMESTAMPTZ '2025-10-02 02:00:00Z' AS ledger_updt_ts
    FROM offered_messages
    LEFT JOIN stage_fx_rates
        ON cd_currency = price_currency
        AND event_day >= dt_effective AND event_day < dt_effective_out
)
SELECT id, 'inserted' AS action, * EXCLUDE (id) FROM written ANTI JOIN txn_ledger USING (id)
UNION ALL
SELECT w.id, 'updated', w.* EXCLUDE (id)
FROM written w
JOIN txn_ledger l ON l.id = w.id AND l.txn_last_update_timestamp < w.txn_last_update_timestamp
UNION ALL
SELECT id, 'kept', txn_last_update_timestamp, plant, part_num, txn_qty, ep_cost_amt_usd,
    extended_actual_cost_usd, ledger_updt_ts
FROM txn_ledger l
ANTI JOIN written w ON l.id = w.id AND l.txn_last_update_timestamp < w.txn_last_update_timestamp
