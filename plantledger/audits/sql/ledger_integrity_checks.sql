WITH verdicts AS (
    SELECT id,
        count(*) OVER (PARTITION BY id) > 1 AS repeated_id,
        cleaned(plant) IS NULL AS no_plant,
        day IS NULL AS no_event_date,
        txn_last_update_timestamp IS NULL AS no_version_time,
        ep_cost_amt IS NOT NULL AND ep_cost_amt_usd IS NULL AS unconverted_cost,
        extended_actual_cost IS DISTINCT FROM ep_cost_amt * txn_qty AS extended_cost,
        usd IS DISTINCT FROM ep_cost_amt_usd * txn_qty AS extended_cost_usd,
        plant IS NOT NULL AND hiermstr_plant_name IS NULL AS no_hierarchy
    FROM ledger_entries
    -- A row that fails nothing keeps every check in the result of an empty ledger.
    UNION ALL BY NAME SELECT NULL AS id
)
SELECT check_name, count(*) FILTER (fails) AS failed_rows, min(id) FILTER (fails) AS first_id
FROM verdicts UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (id))))
GROUP BY check_name
