WITH amounts AS (
    SELECT id, ifnull(sum(abs(usd)), 0) AS amount_usd FROM ledger_entries GROUP BY id
)
SELECT *, sum(amount_usd) OVER (ORDER BY id) AS cumulative_usd,
    floor(cumulative_usd)::BIGINT // 10000 - floor(cumulative_usd - amount_usd)::BIGINT // 10000
        AS hits
FROM amounts
QUALIFY hits > 0
