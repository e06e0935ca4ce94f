WITH layers_on_the_day AS (
    SELECT plant, part_num, day, ep_cost_amt_usd,
        greatest(0, least(sum(movement) OVER stock, sum(units) OVER stock)) AS on_hand,
        greatest(0, least(units, on_hand - (sum(units) OVER newest_first - units)))::BIGINT AS taken
    FROM (
        SELECT *, if((rule = '74' OR is_production) AND txn_qty > 0, txn_qty, 0) AS units
        FROM stock_movements WHERE day <= DATE '2025-06-01'
    )
    WINDOW stock AS (PARTITION BY plant, part_num),
        newest_first AS (
            PARTITION BY plant, part_num ORDER BY day DESC, id DESC, ep_cost_amt_usd DESC
            ROWS UNBOUNDED PRECEDING
        )
)
SELECT plant,
    CASE
        WHEN DATE '2025-06-01' - day >= 360 THEN 360
        WHEN DATE '2025-06-01' - day >= 180 THEN 180
        WHEN DATE '2025-06-01' - day >= 90 THEN 90
        WHEN DATE '2025-06-01' - day >= 30 THEN 30
        ELSE 0
    END AS min_age_days,
    count(DISTINCT part_num) AS parts,
    sum(taken)::BIGINT AS on_hand_qty,
    ifnull(sum(ep_cost_amt_usd * taken), 0) AS value_usd,
    ifnull(sum(taken) FILTER (ep_cost_amt_usd IS NULL), 0)::BIGINT AS unpriced_qty
FROM layers_on_the_day WHERE taken > 0 GROUP BY ALL
