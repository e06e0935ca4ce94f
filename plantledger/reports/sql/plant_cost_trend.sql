WITH calendar AS (
    SELECT plant, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM ledger_entries GROUP BY plant
), monthly AS (
    SELECT c.plant, c.month, ifnull(sum(usd), 0) AS cost_usd
    FROM calendar c
    LEFT JOIN ledger_entries l ON l.plant IS NOT DISTINCT FROM c.plant AND l.month = c.month
    GROUP BY ALL
)
SELECT *, cost_usd - lag(cost_usd) OVER (PARTITION BY plant ORDER BY month) AS change_usd,
    sum(cost_usd) OVER (PARTITION BY plant ORDER BY month ROWS 2 PRECEDING) AS trailing_3m_usd,
    sum(cost_usd) OVER (PARTITION BY plant, year(month) ORDER BY month) AS ytd_usd
FROM monthly
