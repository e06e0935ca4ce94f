WITH prices AS (
    SELECT month, txn_qty,
        unnest(['cusinv', 'ep', 'le', 'po', 'tp']) AS cost_kind,
        unnest([cusinv_cost_amt, ep_cost_amt, le_cost_amt, po_unit_cost_amt, tp_unit_cost_amt])
            AS amount,
        unnest([cusinv_cost_amt_usd, ep_cost_amt_usd, le_cost_amt_usd, po_unit_cost_amt_usd,
                tp_unit_cost_amt_usd]) AS dollars,
        unnest([cusinv_currency_code, ep_currency_code, le_currency_code, po_currency_code,
                tp_currency_code]) AS code
    FROM ledger_entries WHERE txn_qty IS NOT NULL
)
SELECT cost_kind, trimmed(code) AS currency, month, count(*) AS entries,
    sum(amount * txn_qty) AS local_value, ifnull(sum(dollars * txn_qty), 0) AS usd_value,
    ifnull(sum(amount * txn_qty) FILTER (dollars IS NULL), 0) AS unconverted_value
FROM prices WHERE amount IS NOT NULL GROUP BY ALL
