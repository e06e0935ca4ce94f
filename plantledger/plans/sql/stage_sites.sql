SELECT DISTINCT trimmed(cd_supplr_site) AS cd_supplr_site, trimmed(na_site_name) AS na_site_name,
    trimmed(cd_sp_country_code) AS cd_sp_country_code
FROM (SELECT * FROM site_a UNION ALL BY NAME SELECT * FROM site_b)
