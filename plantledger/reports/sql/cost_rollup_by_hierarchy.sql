WITH placed AS (
    SELECT hiermstr_region AS region, hiermstr_division_display_name AS division, plant,
        cmms_dept_code AS dept, usd
    FROM ledger_entries
), totals AS (
    SELECT (4 - bit_count(grouping(region, division, plant, dept)))::INTEGER AS level,
        region, division, plant, dept, count(*) AS txn_rows, ifnull(sum(usd), 0) AS cost_usd
    FROM placed GROUP BY ROLLUP (region, division, plant, dept)
)
SELECT *, if(level > 0, cost_usd::DOUBLE / nullif(sum(cost_usd) OVER siblings, 0), NULL)
    AS share_of_parent
FROM totals
WINDOW siblings AS (PARTITION BY level, [region, division, plant][:level - 1])
