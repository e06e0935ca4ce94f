WITH dated AS (
    SELECT * FROM ledger_entries
    WHERE plant IS NOT NULL AND part_num IS NOT NULL AND day IS NOT NULL
), months AS (
    SELECT DISTINCT plant, month FROM dated
), stocks AS (
    SELECT m.plant, m.month, part_num, sum(movement)::BIGINT AS units
    FROM months m JOIN stock_movements s ON s.plant = m.plant AND s.month <= m.month GROUP BY ALL
), prices AS (
    SELECT DISTINCT ON (m.plant, m.month, part_num) m.plant, m.month, part_num, ep_cost_amt_usd
    FROM months m JOIN dated d ON d.plant = m.plant AND d.month <= m.month
    WHERE ep_cost_amt_usd IS NOT NULL
    ORDER BY day DESC, id DESC, ep_cost_amt_usd DESC
), closings AS (
    SELECT plant, month, sum(ep_cost_amt_usd * units) AS closing
    FROM stocks JOIN prices USING (plant, month, part_num) GROUP BY ALL
), flows AS (
    SELECT plant, month,
        sum(ep_cost_amt_usd * movement) FILTER (rule IN ('74', '34')) AS received,
        sum(ep_cost_amt_usd * movement) FILTER (is_production) AS produced,
        sum(ep_cost_amt_usd * movement) FILTER (rule = '64') AS shipped,
        sum(ep_cost_amt_usd * movement) FILTER (is_scrap) AS scrapped,
        sum(ep_cost_amt_usd * movement) FILTER (rule IN ('50', '58')) AS adjusted,
        sum(ep_cost_amt_usd * movement) AS moved,
        count(*) FILTER (ep_cost_amt_usd IS NULL) AS unpriced
    FROM stock_movements GROUP BY plant, month
)
SELECT plant, month,
    ifnull(lag(closing) OVER (PARTITION BY plant ORDER BY month), 0) AS opening_usd,
    ifnull(received, 0) AS received_usd, ifnull(produced, 0) AS produced_usd,
    ifnull(shipped, 0) AS shipped_usd, ifnull(scrapped, 0) AS scrapped_usd,
    ifnull(adjusted, 0) AS adjusted_usd, ifnull(closing, 0) AS closing_usd,
    closing_usd - opening_usd - ifnull(moved, 0) AS revaluation_usd,
    ifnull(unpriced, 0) AS unpriced_rows
FROM months LEFT JOIN closings USING (plant, month) LEFT JOIN flows USING (plant, month)
