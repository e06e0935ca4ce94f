WITH points AS (
    SELECT part_num, day - max(day) OVER (PARTITION BY part_num) AS x, ln(ep_cost_amt_usd) AS y
    FROM ledger_entries WHERE part_num IS NOT NULL AND day IS NOT NULL AND ep_cost_amt_usd > 0
)
SELECT part_num, count(*) AS observations, exp(30 * regr_slope(y, x)) AS factor_30d,
    exp(regr_intercept(y, x)) AS fitted_cost_usd
FROM points GROUP BY part_num HAVING count(DISTINCT x) >= 5 AND min(x) <= -90
