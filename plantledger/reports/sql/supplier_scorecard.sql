WITH deliveries AS (
    SELECT *, cleaned(gsdb_shipped_from_code) AS supplier,
        if(rule = '74', day - as_date(shipment_date), NULL)::INTEGER AS transit
    FROM ledger_entries WHERE rule IN ('74', '34') AND supplier IS NOT NULL
), names AS (
    SELECT DISTINCT ON (cd_supplr_site) * FROM stage_sites ORDER BY ALL DESC
)
SELECT supplier, names.na_site_name AS site_name, names.cd_sp_country_code AS country,
    count(*) FILTER (rule = '74') AS receipts,
    count(cleaned(quality_reject_code)) FILTER (rule = '74') AS rejected,
    rejected / nullif(receipts, 0) AS reject_rate,
    ifnull(sum(usd) FILTER (rule = '74'), 0) AS received_usd,
    -ifnull(sum(usd) FILTER (rule = '34'), 0) AS returned_usd,
    list(transit ORDER BY transit NULLS LAST)[(count(transit) + 1) // 2] AS median_transit_days
FROM deliveries LEFT JOIN names ON cd_supplr_site = supplier
GROUP BY 1, 2, 3
