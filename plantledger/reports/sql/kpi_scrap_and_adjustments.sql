SELECT plant, month,
    ifnull(sum(txn_qty) FILTER (rule = '51'), 0)::BIGINT AS qty_51,
    ifnull(sum(usd) FILTER (rule = '51'), 0) AS usd_51,
    ifnull(sum(txn_qty) FILTER (rule = '51E'), 0)::BIGINT AS qty_51e,
    ifnull(sum(usd) FILTER (rule = '51E'), 0) AS usd_51e,
    ifnull(sum(txn_qty) FILTER (rule = '50'), 0)::BIGINT AS qty_50,
    ifnull(sum(usd) FILTER (rule = '50'), 0) AS usd_50,
    ifnull(sum(txn_qty) FILTER (rule = '58'), 0)::BIGINT AS qty_58,
    ifnull(sum(usd) FILTER (rule = '58'), 0) AS usd_58,
    ifnull(sum(part_four_wall_variance_qty), 0)::BIGINT AS four_wall_variance_qty,
    ifnull(sum(part_labor_hour_adj_qty), 0)::BIGINT AS labor_hour_adj_qty
FROM ledger_entries WHERE rule IN ('51', '51E', '50', '58')
GROUP BY plant, month
