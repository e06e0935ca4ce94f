WITH stored_cells AS (
    SELECT * FROM (
        SELECT id, txn_last_update_timestamp AS version,
            COLUMNS(* EXCLUDE (id, ledger_updt_ts))::VARCHAR
        FROM txn_ledger
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, version))))
), rebuilt_cells AS (
    SELECT * FROM (
        SELECT id, txn_last_update_timestamp AS version,
            COLUMNS(* EXCLUDE (id, ledger_updt_ts))::VARCHAR
        FROM ledger_full_reload
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, version))))
)
SELECT
    CASE
        WHEN r.id IS NULL THEN 'stored_only'
        WHEN s.id IS NULL THEN 'rebuilt_only'
        WHEN s.version IS NOT DISTINCT FROM r.version THEN 'same_version'
        ELSE 'other_version'
    END AS pairing,
    column_name,
    count(*) FILTER (s.value IS NOT DISTINCT FROM r.value) AS equal_rows,
    count(s.value) FILTER (r.value IS NULL) AS lost_rows,
    count(r.value) FILTER (s.value IS NULL) AS gained_rows,
    count(*) FILTER (s.value <> r.value) AS changed_rows,
    min(id) FILTER (s.value IS DISTINCT FROM r.value) AS first_id
FROM stored_cells s FULL JOIN rebuilt_cells r USING (id, column_name)
GROUP BY pairing, column_name
