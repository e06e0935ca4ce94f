SELECT id, txn_last_update_timestamp, df_bq_update_ts, current_std AS unit_current_work_std_num,
    coalesce(nullif(budget_std, 0), analyst_std, 0) AS unit_budgted_work_std_num
FROM keyed_messages
JOIN hour_standards USING (message_no)
LEFT JOIN chosen_analysts USING (message_no)
