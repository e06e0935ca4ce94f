SELECT *, if(rule = '64' OR is_scrap, -txn_qty, txn_qty) AS movement
FROM ledger_entries
WHERE (is_production OR is_scrap OR rule IN ('34', '50', '58', '64', '74'))
    AND plant IS NOT NULL AND part_num IS NOT NULL AND txn_qty IS NOT NULL AND day IS NOT NULL
