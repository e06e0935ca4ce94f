-- Every ledger row with short names for what most statements use.
SELECT *,
    trimmed(txn_rule_code) AS rule,
    rule IN ('80', '80E', '80U', '80V', '80W') AS is_production,
    rule IN ('51', '51E') AS is_scrap,
    business_event_effective_date AS day,
    month_of(business_event_effective_date) AS month,
    extended_actual_cost_usd AS usd
FROM txn_ledger
