WITH latest AS (
    SELECT * EXCLUDE (audit_create_date) FROM workcenter
    QUALIFY audit_create_date = max(audit_create_date) OVER ()
)
SELECT * REPLACE (
    lpad(CAST(as_integer(universal_id) AS VARCHAR), 10, '0') AS universal_id,
    padded(department_cmms) AS department_cmms
)
FROM (SELECT trimmed(COLUMNS(*)) FROM latest)
