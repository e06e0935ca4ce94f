WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM ledger_entries
), prices AS (
    SELECT row_no, day,
        unnest([1, 2, 3, 4, 5]) AS kind,
        unnest([cusinv_cost_amt, ep_cost_amt, le_cost_amt, po_unit_cost_amt, tp_unit_cost_amt])
            AS amount,
        unnest([cusinv_cost_amt_usd, ep_cost_amt_usd, le_cost_amt_usd, po_unit_cost_amt_usd,
                tp_unit_cost_amt_usd]) AS stored,
        unnest([cusinv_currency_code, ep_currency_code, le_currency_code, po_currency_code,
                tp_currency_code]) AS code
    FROM numbered
), converted AS (
    SELECT row_no, list(CAST(amount * pc_us_ratio AS DECIMAL(38, 9)) ORDER BY kind) AS new,
        bool_or(CAST(amount * pc_us_ratio AS DECIMAL(38, 9)) IS DISTINCT FROM stored) AS differs
    FROM prices
    LEFT JOIN stage_fx_rates
        ON cd_currency = trimmed(code) AND day >= dt_effective AND day < dt_effective_out
    GROUP BY row_no
)
SELECT id, new[1] AS cusinv_cost_amt_usd, new[2] AS ep_cost_amt_usd, new[3] AS le_cost_amt_usd,
    new[4] AS po_unit_cost_amt_usd, new[5] AS tp_unit_cost_amt_usd,
    new[2] * txn_qty AS extended_actual_cost_usd, usd AS old_extended_usd
FROM numbered JOIN converted USING (row_no)
WHERE differs OR new[2] * txn_qty IS DISTINCT FROM usd
