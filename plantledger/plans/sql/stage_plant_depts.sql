WITH latest AS (
    SELECT gsdb, universal_id, direct_indirect, team_team_leader_level, zone_process_coach, area,
        department, global_common_area, paypoint_department, plant_subcode, plant_code, oploc,
        timekeeping_system, timekeeping_department, scrap_dept_cmms, crib_dept_cpars,
        ierp_department_sap, pos_aurora, fab_card, maximo, fis_assembly_paypoint,
        pto_volumes_workcenter_cmms, ngavs_paypoint
    FROM plant_dept
    QUALIFY audit_create_date = max(audit_create_date) OVER ()
)
SELECT * REPLACE (
    lpad(CAST(as_integer(universal_id) AS VARCHAR), 10, '0') AS universal_id,
    padded(timekeeping_department) AS timekeeping_department,
    padded(scrap_dept_cmms) AS scrap_dept_cmms,
    padded(crib_dept_cpars) AS crib_dept_cpars
)
FROM (SELECT trimmed(COLUMNS(*)) FROM latest)
