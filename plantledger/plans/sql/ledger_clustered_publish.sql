SELECT plant, month, count(*) AS txn_rows, count(DISTINCT id) AS distinct_ids,
    ifnull(sum(txn_qty), 0)::BIGINT AS qty, ifnull(sum(usd), 0) AS cost_usd
FROM ledger_entries GROUP BY plant, month
