WITH counted AS (
    SELECT booked_plant,
        (SELECT count(*) FROM part_matches x WHERE x.message_no = m.message_no) AS part,
        (SELECT count(*) FROM analyst_matches x WHERE x.message_no = m.message_no) AS analyst,
        (SELECT count(*) FROM stage_sites WHERE cd_supplr_site = booked_plant) AS site,
        (SELECT count(*) FROM stage_plant_master WHERE gsdb = booked_plant) AS plant,
        (SELECT count(*) FROM stage_plant_depts
         WHERE gsdb = booked_plant AND scrap_dept_cmms = booked_dept) AS department,
        (SELECT count(*) FROM stage_workcenters
         WHERE gsdb = booked_plant AND department_cmms = booked_dept
            AND work_center_cmms = booked_center) AS workcenter
    FROM accepted_messages m
)
SELECT lookup, booked_plant AS plant, count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS single, count(*) FILTER (matches > 1) AS multiple,
    max(matches) AS max_matches
FROM counted UNPIVOT (matches FOR lookup IN (COLUMNS(* EXCLUDE (booked_plant))))
GROUP BY ALL
