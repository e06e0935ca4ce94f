WITH made AS (
    SELECT plant, part_num, month, sum(txn_qty) AS qty, sum(usd) AS cost
    FROM ledger_entries
    WHERE is_production AND txn_qty > 0
        AND plant IS NOT NULL AND part_num <> '--' AND day IS NOT NULL AND usd IS NOT NULL
    GROUP BY plant, part_num, month
), compared AS (
    SELECT own.*, sum(peer.qty) AS q, sum(peer.cost) AS c
    FROM made own
    JOIN made peer
        ON peer.part_num = own.part_num AND peer.month = own.month AND peer.plant <> own.plant
    GROUP BY ALL
)
SELECT plant, month, count(*) AS shared_parts, sum(cost) AS cost_usd,
    -- The peers' unit cost is rounded half away from zero in whole billionths.
    sum((sign(c) * ((2 * (abs(c) * 1000000000)::HUGEINT + q) // (2 * q)))::DECIMAL(28, 0)
        * 0.000000001 * qty::BIGINT) AS peer_cost_usd,
    cost_usd - peer_cost_usd AS excess_usd,
    cost_usd::DOUBLE / nullif(peer_cost_usd, 0)::DOUBLE AS cost_index
FROM compared GROUP BY plant, month
