WITH parts AS (
    SELECT plant, part_num, ifnull(sum(abs(usd)), 0) AS value_usd
    FROM ledger_entries WHERE plant IS NOT NULL AND part_num IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(value_usd) OVER ranking AS so_far,
        sum(value_usd) OVER (PARTITION BY plant) AS whole
    FROM parts WINDOW ranking AS (PARTITION BY plant ORDER BY value_usd DESC, part_num)
)
SELECT plant, part_num, value_usd, position,
    CASE
        WHEN so_far - value_usd < 0.80 * whole THEN 'A'
        WHEN so_far - value_usd < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class,
    so_far::DOUBLE / nullif(whole, 0) AS cumulative_share
FROM ranked
