WITH offers AS (
    SELECT id, txn_last_update_timestamp, booked_plant AS plant, month_of(event_day) AS month,
        CAST(price * pc_us_ratio AS DECIMAL(38, 9)) * quantity AS usd
    FROM offered_messages
    LEFT JOIN stage_fx_rates
        ON cd_currency = price_currency
        AND event_day >= dt_effective AND event_day < dt_effective_out
), effects AS (
    SELECT plant, month, 'inserted' AS effect, usd FROM offers ANTI JOIN txn_ledger USING (id)
    UNION ALL
    SELECT unnest([l.plant, o.plant]), unnest([l.month, o.month]),
        unnest(['replaced', 'replacing']), unnest([l.usd, o.usd])
    FROM offers o
    JOIN ledger_entries l
        ON l.id = o.id AND l.txn_last_update_timestamp < o.txn_last_update_timestamp
)
SELECT plant, month,
    count(*) FILTER (effect = 'inserted') AS inserted_rows,
    ifnull(sum(usd) FILTER (effect = 'inserted'), 0) AS inserted_usd,
    count(*) FILTER (effect = 'replaced') AS replaced_rows,
    ifnull(sum(usd) FILTER (effect = 'replaced'), 0) AS replaced_usd,
    count(*) FILTER (effect = 'replacing') AS replacing_rows,
    ifnull(sum(usd) FILTER (effect = 'replacing'), 0) AS replacing_usd,
    inserted_usd - replaced_usd + replacing_usd AS net_usd
FROM effects GROUP BY plant, month
