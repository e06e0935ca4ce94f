WITH legs AS (
    SELECT * FROM (
        SELECT DISTINCT rule, id, txn_last_update_timestamp AS booked_at,
            cleaned(adv_shipping_notice_num) AS notice, base AS part_base
        FROM accepted_messages
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT s.id, s.booked_at AS shipped_at, s.notice, s.part_base,
    count(DISTINCT r.id) AS receipts, min(r.booked_at) AS first_received_at
FROM legs s
LEFT JOIN legs r
    ON r.rule = '74' AND r.notice = s.notice AND r.part_base = s.part_base
    AND r.booked_at BETWEEN s.booked_at AND s.booked_at + INTERVAL 336 HOUR
WHERE s.rule = '64'
GROUP BY ALL
