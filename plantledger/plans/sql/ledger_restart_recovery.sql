SELECT 1 AS attempt, 0::BIGINT AS inserted, 0::BIGINT AS updated, count(*) AS ledger_rows,
    ifnull(sum(txn_qty), 0)::BIGINT AS total_qty
FROM txn_ledger
UNION ALL
SELECT 2, count(*) FILTER (action = 'inserted'), count(*) FILTER (action = 'updated'), count(*),
    ifnull(sum(txn_qty), 0)::BIGINT
FROM ledger_incremental_load
UNION ALL
SELECT 3, 0, 0, count(*), ifnull(sum(txn_qty), 0)::BIGINT FROM ledger_incremental_load
