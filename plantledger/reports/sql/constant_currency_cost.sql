WITH restated AS (
    SELECT plant, month, usd,
        CAST(ep_cost_amt * pc_us_ratio AS DECIMAL(38, 9)) * txn_qty AS at_budget_rate,
        usd IS NOT NULL AND at_budget_rate IS NOT NULL AS is_usable
    FROM ledger_entries
    LEFT JOIN stage_fx_rates
        ON cd_currency = trimmed(ep_currency_code)
        AND dt_effective <= DATE '2025-01-01' AND DATE '2025-01-01' < dt_effective_out
)
SELECT plant, month, ifnull(sum(usd) FILTER (is_usable), 0) AS actual_usd,
    ifnull(sum(at_budget_rate) FILTER (is_usable), 0) AS constant_usd,
    actual_usd - constant_usd AS fx_effect_usd, count(*) FILTER (NOT is_usable) AS skipped_rows
FROM restated GROUP BY plant, month
