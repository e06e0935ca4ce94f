WITH texts AS (
    SELECT * EXCLUDE (id, txn_last_update_timestamp, df_bq_update_ts, source_business_date,
                      business_event_effective_date, receipt_date)
    FROM txn_messages
    -- One more row of nulls, not counted below, keeps every column in the result of no messages.
    UNION ALL BY NAME SELECT NULL AS status
)
SELECT column_name,
    count(*) FILTER (raw IS NULL) - 1 AS null_rows,
    count(raw) FILTER (cleaned(raw) IS NULL) AS blank_rows,
    count(*) FILTER (raw <> trimmed(raw)) AS padded_rows,
    count(*) FILTER (contains(raw, chr(0))) AS nul_rows,
    count(DISTINCT cleaned(raw)) AS distinct_values,
    max(length(raw))::INTEGER AS max_length
FROM texts UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
