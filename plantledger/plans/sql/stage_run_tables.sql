WITH sizes(stage, row_count) AS (
    SELECT 'transactions', count(*) FROM stage_transactions
    UNION ALL SELECT 'part_master', count(*) FROM stage_part_master
    UNION ALL SELECT 'fx_rates', count(*) FROM stage_fx_rates
    UNION ALL SELECT 'sites', count(*) FROM stage_sites
    UNION ALL SELECT 'cycle_analysts', count(*) FROM stage_cycle_analysts
    UNION ALL SELECT 'plant_master', count(*) FROM stage_plant_master
    UNION ALL SELECT 'plant_depts', count(*) FROM stage_plant_depts
    UNION ALL SELECT 'workcenters', count(*) FROM stage_workcenters
)
SELECT stage,
    unnest(['20251002050000', '20251002060000']) AS run_suffix,
    unnest([TIMESTAMPTZ '2025-10-02 09:00:00Z', TIMESTAMPTZ '2025-10-02 10:00:00Z']) AS expires_at,
    row_count
FROM sizes
