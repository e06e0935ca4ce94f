WITH chosen AS (
    SELECT DISTINCT ON (gsdb, scrap_dept_cmms) * FROM stage_plant_depts ORDER BY ALL DESC
), departments AS (
    SELECT gsdb, COLUMNS(* EXCLUDE (gsdb)) AS "hierplt_\0" FROM chosen
), centers AS (
    SELECT DISTINCT ON (gsdb, department_cmms, work_center_cmms) * FROM stage_workcenters
    ORDER BY universal_id DESC, zone_process_coach DESC
)
SELECT id, txn_last_update_timestamp, df_bq_update_ts,
    d.* EXCLUDE (gsdb) REPLACE (
        ifnull(c.universal_id, d.hierplt_universal_id) AS hierplt_universal_id,
        ifnull(c.zone_process_coach, d.hierplt_zone_process_coach) AS hierplt_zone_process_coach
    )
FROM keyed_messages
LEFT JOIN departments d ON d.gsdb = booked_plant AND d.hierplt_scrap_dept_cmms = booked_dept
LEFT JOIN centers c
    ON c.gsdb = booked_plant AND c.department_cmms = booked_dept
    AND c.work_center_cmms = booked_center
