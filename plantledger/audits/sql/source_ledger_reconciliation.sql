WITH items AS (
    SELECT booked_plant AS plant, event_day AS day, 'accepted' AS side FROM accepted_messages
    UNION ALL BY NAME
    SELECT booked_plant AS plant, event_day AS day, 'source' AS side, quantity,
        id NOT IN (SELECT id FROM txn_ledger) AS is_missing,
        EXISTS (
            SELECT 1 FROM txn_ledger l
            WHERE l.id = o.id AND l.txn_last_update_timestamp < o.txn_last_update_timestamp
        ) AS is_outdated,
        pc_us_ratio IS NULL AS has_no_rate
    FROM offered_messages o
    LEFT JOIN stage_fx_rates
        ON cd_currency = price_currency
        AND event_day >= dt_effective AND event_day < dt_effective_out
    UNION ALL BY NAME
    SELECT plant, day, 'ledger' AS side, txn_qty AS quantity FROM ledger_entries
)
SELECT plant, day,
    count(*) FILTER (side = 'accepted') AS accepted_rows,
    count(*) FILTER (side = 'source') AS source_rows,
    ifnull(sum(quantity) FILTER (side = 'source'), 0)::BIGINT AS source_qty,
    count(*) FILTER (is_missing) AS missing_rows,
    count(*) FILTER (is_outdated) AS outdated_rows,
    count(*) FILTER (has_no_rate) AS no_rate_rows,
    count(*) FILTER (side = 'ledger') AS ledger_rows,
    ifnull(sum(quantity) FILTER (side = 'ledger'), 0)::BIGINT AS ledger_qty,
    source_qty - ledger_qty AS qty_gap
FROM items GROUP BY plant, day
