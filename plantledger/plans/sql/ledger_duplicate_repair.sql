SELECT id, txn_last_update_timestamp, ledger_updt_ts, txn_qty, extended_actual_cost_usd,
    count(*) OVER copies - 1 AS removed_rows,
    ifnull(sum(usd) OVER copies, 0) - ifnull(usd, 0) AS removed_usd
FROM ledger_entries
WINDOW copies AS (PARTITION BY id)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY txn_last_update_timestamp DESC, ledger_updt_ts DESC, txn_qty DESC, usd DESC
) = 1
