WITH chosen AS (
    SELECT DISTINCT ON (gsdb) * FROM stage_plant_master ORDER BY ALL DESC
), new AS (
    SELECT * FROM chosen
    UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (COLUMNS(* EXCLUDE (gsdb))))
), old AS (
    SELECT * FROM (SELECT plant, usd, COLUMNS('^hiermstr_') FROM ledger_entries)
    UNPIVOT INCLUDE NULLS (old_value FOR stored_as IN (COLUMNS('^hiermstr_')))
)
SELECT plant, attribute, old_value, new_value, count(*) AS txn_rows, ifnull(sum(usd), 0) AS cost_usd
FROM old JOIN new ON gsdb = plant AND stored_as = 'hiermstr_' || attribute
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
