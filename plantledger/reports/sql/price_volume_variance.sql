WITH monthly AS (
    SELECT plant, part_num, month, sum(txn_qty) AS q, sum(usd) AS c,
        -- The unit cost, rounded half away from zero in whole billionths.
        (sign(c) * ((2 * (abs(c) * 1000000000)::HUGEINT + q) // (2 * q)))::DECIMAL(28, 0)
            * 0.000000001 AS unit_cost
    FROM ledger_entries
    WHERE is_production AND txn_qty > 0
        AND plant IS NOT NULL AND part_num IS NOT NULL AND day IS NOT NULL AND usd IS NOT NULL
    GROUP BY plant, part_num, month
), before AS (
    SELECT plant, part_num, (month + INTERVAL 1 MONTH)::DATE AS month,
        q AS q0, c AS c0, unit_cost AS p0
    FROM monthly
)
SELECT plant, month,
    ifnull(sum(c - c0 - p0 * (q - q0)::BIGINT), 0) AS price_usd,
    ifnull(sum(p0 * (q - q0)::BIGINT), 0) AS volume_usd,
    ifnull(sum(CASE WHEN q0 IS NULL THEN c WHEN q IS NULL THEN -c0 END), 0) AS mix_usd,
    price_usd + volume_usd + mix_usd AS change_usd
FROM monthly FULL JOIN before USING (plant, part_num, month)
GROUP BY plant, month HAVING count(q) > 0 AND count(q0) > 0
