WITH firsts AS (
    SELECT DISTINCT ON (id, txn_last_update_timestamp)
        booked_plant AS plant, utc_day(df_bq_update_ts) AS load_date,
        floor((epoch_us(df_bq_update_ts) - epoch_us(txn_last_update_timestamp)) / 1e6)::BIGINT
            AS delay
    FROM accepted_messages WHERE txn_last_update_timestamp IS NOT NULL
    ORDER BY df_bq_update_ts
)
SELECT plant, load_date, count(*) AS versions,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds, count(*) FILTER (delay > 86400) AS late_versions
FROM firsts GROUP BY plant, load_date
