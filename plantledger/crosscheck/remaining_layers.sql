-- Every stock movement with the units of it that are still on hand, first in, first out.
SELECT plant, part_num, day, ep_cost_amt_usd,
    greatest(0, least(sum(movement) OVER stock, sum(units) OVER stock)) AS on_hand,
    greatest(0, least(units, on_hand - (sum(units) OVER newest_first - units)))::BIGINT AS taken
FROM (
    SELECT *, if((rule = '74' OR is_production) AND txn_qty > 0, txn_qty, 0) AS units
    FROM stock_movements
)
WINDOW stock AS (PARTITION BY plant, part_num),
    newest_first AS (
        PARTITION BY plant, part_num ORDER BY day DESC, id DESC, ep_cost_amt_usd DESC
        ROWS UNBOUNDED PRECEDING
    )
