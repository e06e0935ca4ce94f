-- The first load sees the messages loaded before it, the second all of them.
WITH seen AS (
    SELECT * FROM (SELECT *, unnest([1, 2]) AS run FROM accepted_messages)
    WHERE run = 2 OR df_bq_update_ts < TIMESTAMPTZ '2025-09-30 02:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY run, file_id, txn_last_update_timestamp, prefix, base, suffix, control, rule
        ORDER BY df_bq_update_ts DESC, id DESC
    ) = 1
), offers AS (
    SELECT id, txn_last_update_timestamp AS version, booked_plant AS plant,
        concat(prefix, '-', base, '-', suffix) AS part_num, month_of(event_day) AS month, quantity,
        CAST(price * pc_us_ratio AS DECIMAL(38, 9)) * quantity AS usd, run
    FROM seen
    LEFT JOIN stage_fx_rates
        ON cd_currency = price_currency
        AND event_day >= dt_effective AND event_day < dt_effective_out
    QUALIFY row_number() OVER (
        PARTITION BY run, id ORDER BY txn_last_update_timestamp DESC, df_bq_update_ts DESC
    ) = 1
), opened AS (
    SELECT id, txn_last_update_timestamp AS version, plant, part_num, month, txn_qty AS quantity,
        usd, 0 AS run
    FROM ledger_entries
), after_first AS (
    SELECT * FROM opened l ANTI JOIN offers o ON o.run = 1 AND o.id = l.id AND o.version > l.version
    UNION ALL
    SELECT o.* FROM opened l JOIN offers o ON o.run = 1 AND o.id = l.id AND o.version > l.version
    UNION ALL
    SELECT * FROM offers o ANTI JOIN opened USING (id) WHERE o.run = 1
), every_row AS (
    SELECT l.*, o.id IS NULL AS stays
    FROM after_first l LEFT JOIN offers o ON o.run = 2 AND o.id = l.id AND o.version > l.version
    UNION ALL
    SELECT o.*, true
    FROM after_first l JOIN offers o ON o.run = 2 AND o.id = l.id AND o.version > l.version
    UNION ALL
    SELECT *, true FROM offers o ANTI JOIN after_first USING (id) WHERE o.run = 2
)
SELECT plant, part_num, month, count(*) FILTER (stays) AS txn_rows,
    count(*) FILTER (stays AND (quantity IS NULL OR usd IS NULL)) AS unpriced_rows,
    ifnull(sum(quantity) FILTER (stays AND usd IS NOT NULL), 0)::BIGINT AS qty,
    ifnull(sum(usd) FILTER (stays AND quantity IS NOT NULL), 0) AS cost_usd,
    cost_usd::DOUBLE / nullif(qty, 0) AS cost_per_unit,
    count(*) FILTER (run = 2) AS added_rows, count(*) FILTER (NOT stays) AS removed_rows
FROM every_row GROUP BY plant, part_num, month HAVING txn_rows > 0
