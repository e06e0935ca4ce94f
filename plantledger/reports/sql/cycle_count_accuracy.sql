SELECT plant, cycle_check_analyst, month, count(part_four_wall_variance_qty) AS counts,
    count(*) FILTER (part_four_wall_variance_qty = 0) AS exact_counts,
    exact_counts / nullif(counts, 0) AS accuracy,
    ifnull(sum(abs(part_four_wall_variance_qty)), 0)::BIGINT AS abs_variance_qty,
    ifnull(sum(abs(part_four_wall_variance_qty) * ep_cost_amt_usd), 0) AS abs_variance_usd,
    ifnull(sum(verification_cnt), 0)::BIGINT AS checks,
    ifnull(sum(verification_crct_cnt), 0)::BIGINT AS corrected_checks
FROM ledger_entries WHERE rule = '50'
GROUP BY plant, cycle_check_analyst, month
