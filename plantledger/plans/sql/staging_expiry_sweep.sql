WITH staged AS (
    SELECT stage, row_count,
        unnest(['20251002020000', '20251002030000', '20251002050000']) AS run_suffix,
        TIMESTAMPTZ '2025-10-02 00:00:00Z' + to_hours(unnest([6, 7, 9])) AS expires_at
    FROM (SELECT DISTINCT stage, row_count FROM stage_run_tables)
), listed AS (
    SELECT *,
        TIMESTAMPTZ '2025-10-02 00:00:00Z' + to_minutes(unnest([359, 420, 540])) AS swept_at,
        TIMESTAMPTZ '2025-10-02 00:00:00Z' + to_minutes(unnest([0, 359, 420])) AS swept_before
    FROM (
        SELECT * FROM staged
        WHERE run_suffix <> '20251002030000' OR stage IN ('part_master', 'fx_rates', 'sites')
        UNION ALL SELECT 'iso_country', count(*), NULL, NULL FROM iso_country
    )
)
SELECT swept_at, stage, run_suffix, expires_at, row_count,
    if(expires_at <= swept_at, 'removed', 'kept') AS action
FROM listed WHERE expires_at IS NULL OR expires_at > swept_before
