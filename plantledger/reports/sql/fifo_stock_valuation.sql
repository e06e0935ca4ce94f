SELECT plant, part_num, max(on_hand)::BIGINT AS on_hand_qty,
    ifnull(sum(ep_cost_amt_usd * taken), 0) AS value_usd,
    ifnull(sum(taken) FILTER (ep_cost_amt_usd IS NULL), 0)::BIGINT AS unpriced_qty,
    min(day) FILTER (taken > 0) AS oldest_day
FROM remaining_layers GROUP BY plant, part_num
