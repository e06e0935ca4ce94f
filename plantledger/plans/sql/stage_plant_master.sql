SELECT trimmed(COLUMNS(*))
FROM (
    SELECT * EXCLUDE (audit_create_date) FROM plant_master
    QUALIFY audit_create_date = max(audit_create_date) OVER ()
)
