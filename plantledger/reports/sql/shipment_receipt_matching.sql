WITH legs AS (
    SELECT rule, cleaned(adv_shipping_notice_num) AS notice, part_num, plant,
        gsdb_shipped_from_code AS other, ifnull(sum(txn_qty), 0)::BIGINT AS qty,
        min(day) AS first_day, max(day) AS last_day
    FROM ledger_entries
    WHERE notice IS NOT NULL AND part_num IS NOT NULL AND plant IS NOT NULL AND other IS NOT NULL
    GROUP BY ALL
)
SELECT s.notice, s.part_num, s.plant AS sender, s.other AS receiver,
    s.qty AS shipped_qty, ifnull(r.qty, 0) AS received_qty,
    s.first_day AS shipped_on, r.last_day AS received_on,
    CASE sign(r.qty - s.qty)
        WHEN 0 THEN 'matched' WHEN -1 THEN 'short' WHEN 1 THEN 'over' ELSE 'in_transit'
    END AS outcome
FROM legs s
LEFT JOIN legs r
    ON r.rule = '74' AND r.notice = s.notice AND r.part_num = s.part_num
    AND r.plant = s.other AND r.other = s.plant
WHERE s.rule = '64'
