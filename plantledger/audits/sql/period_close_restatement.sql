WITH events_at_close AS (
    SELECT DISTINCT ON (file_id, txn_last_update_timestamp, prefix, base, suffix, control, rule) *
    FROM accepted_messages WHERE df_bq_update_ts < TIMESTAMPTZ '2025-08-01 00:00:00Z'
    ORDER BY df_bq_update_ts DESC, id DESC
), views AS (
    SELECT *, false AS at_close FROM offered_messages
    UNION ALL
    (SELECT DISTINCT ON (id) *, true FROM events_at_close
     ORDER BY txn_last_update_timestamp DESC, df_bq_update_ts DESC)
)
SELECT booked_plant AS plant, month_of(event_day) AS month, price_currency AS currency,
    count(*) FILTER (at_close) AS close_rows,
    ifnull(sum(quantity) FILTER (at_close), 0)::BIGINT AS close_qty,
    ifnull(sum(price * quantity) FILTER (at_close), 0) AS close_cost,
    count(*) FILTER (NOT at_close) AS now_rows,
    ifnull(sum(quantity) FILTER (NOT at_close), 0)::BIGINT AS now_qty,
    ifnull(sum(price * quantity) FILTER (NOT at_close), 0) AS now_cost,
    now_cost - close_cost AS cost_change
FROM views WHERE event_day < DATE '2025-08-01'
GROUP BY 1, 2, 3
