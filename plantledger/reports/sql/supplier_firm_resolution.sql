WITH RECURSIVE listed AS (
    SELECT DISTINCT cleaned(cd_supplr_site) AS site,
        regexp_replace(lower(na_site_name), '[^\p{L}\p{Nd}]', '', 'g') AS name,
        lower(cleaned(cd_sp_country_code)) AS country
    FROM (SELECT * FROM site_a UNION ALL SELECT * FROM site_b)
    WHERE site IS NOT NULL
), edits AS (
    SELECT *, unnest(range(length(name))) AS kept FROM listed
), links AS (
    -- The second name is the first with one character replaced, perhaps by itself, or left out.
    SELECT DISTINCT unnest([a.site, b.site]) AS site, unnest([b.site, a.site]) AS other
    FROM edits a JOIN listed b ON a.country = b.country
    WHERE b.name <> '' AND left(a.name, kept) = left(b.name, kept)
        AND substr(a.name, kept + 2) IN (substr(b.name, kept + 1), substr(b.name, kept + 2))
), reached(site, other) AS (
    SELECT site, site FROM listed
    UNION
    SELECT r.site, l.other FROM reached r JOIN links l ON l.site = r.other
), purchases AS (
    SELECT cleaned(gsdb_shipped_from_code) AS site, sum(usd) AS usd
    FROM ledger_entries WHERE rule IN ('74', '34') GROUP BY ALL
)
SELECT site, firm_id, count(*) OVER firm AS firm_sites, ifnull(usd, 0) AS site_usd,
    ifnull(sum(usd) OVER firm, 0) AS firm_usd
FROM (SELECT site, min(other) AS firm_id FROM reached GROUP BY site)
LEFT JOIN purchases USING (site)
WINDOW firm AS (PARTITION BY firm_id)
