-- What a stream counts: the newest accepted message of each id, with its dollar price.
SELECT m.*, CAST(m.price * r.pc_us_ratio AS DECIMAL(38, 9)) AS price_usd
FROM accepted_messages m
LEFT JOIN stage_fx_rates r
    ON r.cd_currency = m.price_currency
    AND m.event_day >= r.dt_effective AND m.event_day < r.dt_effective_out
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY txn_last_update_timestamp DESC, df_bq_update_ts DESC
) = 1
