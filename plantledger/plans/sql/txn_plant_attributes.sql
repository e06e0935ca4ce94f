WITH chosen AS (
    SELECT DISTINCT ON (gsdb) * FROM stage_plant_master ORDER BY ALL DESC
), named AS (
    SELECT gsdb, COLUMNS(* EXCLUDE (gsdb)) AS "hiermstr_\0" FROM chosen
)
SELECT id, txn_last_update_timestamp, df_bq_update_ts, named.* EXCLUDE (gsdb)
FROM keyed_messages LEFT JOIN named ON gsdb = booked_plant
