SELECT booked_plant AS plant, utc_day(df_bq_update_ts) AS load_date, count(*) AS received,
    count(*) FILTER (NOT is_processed) AS wrong_status,
    count(*) FILTER (is_processed AND source_business_date IS NULL) AS no_business_date,
    count(*) FILTER (is_processed AND source_business_date IS NOT NULL AND NOT has_known_rule)
        AS other_rule,
    count(*) FILTER (is_accepted AND is_kept IS NULL) AS duplicates,
    count(is_kept) AS kept
FROM keyed_messages
LEFT JOIN (SELECT message_no, true AS is_kept FROM last_deliveries) USING (message_no)
GROUP BY 1, 2
