WITH prices AS (
    SELECT event_day,
        unnest([cusinv_cost_amt, ep_cost_amt, le_cost_amt, po_unit_cost_amt, tp_unit_cost_amt])
            AS amount,
        unnest([cusinv_currency_code, ep_currency_code, le_currency_code, po_currency_code,
                tp_currency_code]) AS code
    FROM accepted_messages
)
SELECT trimmed(code) AS currency, month_of(event_day) AS month, count(*) AS entries,
    count(*) FILTER (event_day IS NULL) AS undated,
    count(event_day) FILTER (pc_us_ratio IS NULL) AS no_rate,
    count(pc_us_ratio) FILTER (event_day - dt_effective > 7) AS old_rate,
    (max(event_day - dt_effective) FILTER (pc_us_ratio IS NOT NULL))::INTEGER AS max_age_days
FROM prices
LEFT JOIN stage_fx_rates
    ON cd_currency = trimmed(code) AND event_day >= dt_effective AND event_day < dt_effective_out
WHERE as_decimal(amount) IS NOT NULL
GROUP BY 1, 2
