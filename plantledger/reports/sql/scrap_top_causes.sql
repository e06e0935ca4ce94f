WITH causes AS (
    SELECT plant, part_num, cleaned(reason_code) AS reason,
        ifnull(sum(txn_qty), 0)::BIGINT AS scrap_qty, ifnull(sum(usd), 0) AS scrap_usd
    FROM ledger_entries WHERE is_scrap GROUP BY ALL
)
SELECT plant, (row_number() OVER ranking)::INTEGER AS position, * EXCLUDE (plant),
    (sum(scrap_usd) OVER ranking)::DOUBLE / nullif(sum(scrap_usd) OVER (PARTITION BY plant), 0)
        AS cumulative_share
FROM causes
WINDOW ranking AS (
    PARTITION BY plant ORDER BY scrap_usd DESC, part_num NULLS FIRST, reason NULLS FIRST
)
QUALIFY position <= 10
