WITH medians AS (
    SELECT plant, part_num,
        list(ep_cost_amt_usd ORDER BY ep_cost_amt_usd)[(count(*) + 1) // 2] AS median_usd
    FROM txn_ledger WHERE ep_cost_amt_usd IS NOT NULL
    GROUP BY plant, part_num HAVING count(*) >= 5
)
SELECT id, plant, part_num, ep_cost_amt_usd, median_usd,
    if(ep_cost_amt_usd > median_usd, 'high', 'low') AS direction,
    (ep_cost_amt_usd - median_usd) * txn_qty AS impact_usd
FROM txn_ledger JOIN medians USING (plant, part_num)
WHERE median_usd > 0 AND (ep_cost_amt_usd > 3 * median_usd OR 3 * ep_cost_amt_usd < median_usd)
