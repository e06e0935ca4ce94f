SELECT id, txn_last_update_timestamp, df_bq_update_ts, as_of_date, effective_in_date, part_desc
FROM keyed_messages LEFT JOIN part_matches USING (message_no)
QUALIFY row_number() OVER (
    PARTITION BY message_no ORDER BY effective_in_date DESC, part_desc DESC
) = 1
