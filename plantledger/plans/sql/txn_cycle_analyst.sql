SELECT id, txn_last_update_timestamp, df_bq_update_ts,
    if(rule = '50', analyst, NULL) AS cycle_check_analyst, analyst_std
FROM keyed_messages LEFT JOIN chosen_analysts USING (message_no)
