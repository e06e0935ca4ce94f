WITH states AS (
    SELECT DISTINCT ON (id) id, trimmed(status) AS status, booked_plant AS plant,
        min(df_bq_update_ts) OVER history AS first_loaded_at,
        max(df_bq_update_ts) OVER history AS last_loaded_at,
        bool_or(is_accepted) OVER history AS ever_accepted
    FROM keyed_messages
    WINDOW history AS (PARTITION BY id)
    ORDER BY df_bq_update_ts DESC, txn_last_update_timestamp DESC
)
SELECT * FROM states WHERE status IN ('NEW', 'ERROR')
