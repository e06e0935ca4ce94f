SELECT first(id ORDER BY df_bq_update_ts DESC, id DESC) AS id, txn_last_update_timestamp,
    max(df_bq_update_ts) AS df_bq_update_ts, count(*) AS deliveries,
    count(DISTINCT id) AS distinct_ids, min(df_bq_update_ts) AS first_loaded_at
FROM accepted_messages
GROUP BY file_id, txn_last_update_timestamp, prefix, base, suffix, control, rule
