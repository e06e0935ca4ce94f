SELECT code AS cd_currency, dt_effective,
    ifnull(lead(dt_effective) OVER quotes, DATE '9999-12-31') AS dt_effective_out,
    rate AS pc_us_ratio
FROM (
    SELECT trimmed(cd_currency) AS code, dt_effective, as_decimal(pc_us_ratio) AS rate FROM fx_rates
)
WINDOW quotes AS (PARTITION BY code ORDER BY dt_effective NULLS FIRST, rate NULLS FIRST)
