WITH daily AS (
    SELECT plant, part_num, day,
        sum(greatest(movement, 0))::BIGINT AS in_qty,
        sum(greatest(-movement, 0))::BIGINT AS out_qty,
        (sum(sum(movement)) OVER (PARTITION BY plant, part_num ORDER BY day))::BIGINT AS balance_qty
    FROM stock_movements GROUP BY plant, part_num, day
)
SELECT *, min(balance_qty) OVER (PARTITION BY plant, part_num ORDER BY day) AS lowest_balance_qty
FROM daily
