SELECT plant AS sender, gsdb_shipped_from_code AS receiver, month, count(*) AS shipments,
    ifnull(sum(txn_qty), 0)::BIGINT AS qty,
    ifnull(sum(tp_unit_cost_amt_usd * txn_qty), 0) AS transfer_usd,
    ifnull(sum(cusinv_cost_amt_usd * txn_qty), 0) AS customs_usd,
    ifnull(sum((cusinv_cost_amt_usd - tp_unit_cost_amt_usd) * txn_qty), 0) AS gap_usd,
    count(*) - count((cusinv_cost_amt_usd - tp_unit_cost_amt_usd) * txn_qty) AS incomplete_rows
FROM ledger_entries WHERE rule = '64' GROUP BY ALL
