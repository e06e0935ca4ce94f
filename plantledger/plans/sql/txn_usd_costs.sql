WITH prices AS (
    SELECT message_no, event_day,
        unnest([1, 2, 3, 4, 5]) AS kind,
        unnest([cusinv_cost_amt, ep_cost_amt, le_cost_amt, po_unit_cost_amt, tp_unit_cost_amt])
            AS amount,
        unnest([cusinv_currency_code, ep_currency_code, le_currency_code, po_currency_code,
                tp_currency_code]) AS code
    FROM keyed_messages
), converted AS (
    SELECT message_no,
        list(CAST(as_decimal(amount) * pc_us_ratio AS DECIMAL(38, 9)) ORDER BY kind) AS usd
    FROM prices
    LEFT JOIN stage_fx_rates
        ON cd_currency = trimmed(code)
        AND event_day >= dt_effective AND event_day < dt_effective_out
    GROUP BY message_no
)
SELECT id, txn_last_update_timestamp, df_bq_update_ts,
    usd[1] AS cusinv_cost_amt_usd, usd[2] AS ep_cost_amt_usd, usd[3] AS le_cost_amt_usd,
    usd[4] AS po_unit_cost_amt_usd, usd[5] AS tp_unit_cost_amt_usd, quantity AS txn_qty,
    price * quantity AS extended_actual_cost, usd[2] * quantity AS extended_actual_cost_usd
FROM keyed_messages JOIN converted USING (message_no)
