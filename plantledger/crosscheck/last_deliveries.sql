-- One message per event.
SELECT * FROM accepted_messages
QUALIFY row_number() OVER (
    PARTITION BY file_id, txn_last_update_timestamp, prefix, base, suffix, control, rule
    ORDER BY df_bq_update_ts DESC, id DESC
) = 1
