SELECT plant, part_num, month, count(*) AS txn_rows,
    count(*) FILTER (txn_qty IS NULL OR usd IS NULL) AS unpriced_rows,
    ifnull(sum(txn_qty) FILTER (usd IS NOT NULL), 0)::BIGINT AS qty,
    ifnull(sum(usd) FILTER (txn_qty IS NOT NULL), 0) AS cost_usd,
    cost_usd::DOUBLE / nullif(qty, 0) AS cost_per_unit
FROM ledger_entries GROUP BY plant, part_num, month
