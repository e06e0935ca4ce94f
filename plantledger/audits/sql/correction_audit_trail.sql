WITH versions AS (
    SELECT DISTINCT ON (id, txn_last_update_timestamp) *
    FROM accepted_messages WHERE txn_last_update_timestamp IS NOT NULL
    ORDER BY df_bq_update_ts DESC
)
SELECT id, txn_last_update_timestamp AS changed_at,
    lag(txn_last_update_timestamp) OVER history AS previous_at,
    lag(quantity) OVER history AS old_qty, quantity AS new_qty,
    lag(price) OVER history AS old_price, price AS new_price,
    cleaned(correction_reason_code) AS reason
FROM versions
WINDOW history AS (PARTITION BY id ORDER BY txn_last_update_timestamp)
QUALIFY previous_at IS NOT NULL
    AND (old_qty IS DISTINCT FROM new_qty OR old_price IS DISTINCT FROM new_price)
