SELECT plant, gsdb_shipped_from_code AS supplier, month, count(*) AS receipts,
    sum(po_unit_cost_amt_usd * txn_qty) AS order_usd, sum(ep_cost_amt_usd * txn_qty) AS actual_usd,
    order_usd - actual_usd AS variance_usd,
    variance_usd::DOUBLE / nullif(actual_usd, 0) AS variance_ratio
FROM ledger_entries
WHERE rule = '74'
    AND txn_qty IS NOT NULL AND po_unit_cost_amt_usd IS NOT NULL AND ep_cost_amt_usd IS NOT NULL
GROUP BY 1, 2, 3
