WITH priced AS (
    SELECT *, cleaned(ep_currency_code) AS currency FROM ledger_entries
    WHERE plant IS NOT NULL AND part_num IS NOT NULL AND day IS NOT NULL
        AND ep_cost_amt IS NOT NULL AND currency IS NOT NULL
), closing AS (
    SELECT DISTINCT ON (plant, part_num, day) plant, part_num, day, currency, ep_cost_amt
    FROM priced ORDER BY txn_last_update_timestamp DESC, id DESC, ep_cost_amt DESC, currency DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY plant, part_num ORDER BY day)
        - row_number() OVER (PARTITION BY plant, part_num, currency, ep_cost_amt ORDER BY day)
        AS island
    FROM closing
)
SELECT plant, part_num, min(day) AS valid_from,
    lead(min(day), 1, DATE '9999-12-31') OVER (PARTITION BY plant, part_num ORDER BY min(day))
        AS valid_to,
    currency, ep_cost_amt, count(*) AS days_seen
FROM islands GROUP BY plant, part_num, currency, ep_cost_amt, island
