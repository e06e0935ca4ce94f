SELECT id, txn_last_update_timestamp, df_bq_update_ts, na_site_name, cd_sp_country_code,
    iso_cntry_alpha_three_cd, iso_cntry_alpha_three_cd AS iso3_country_std
FROM keyed_messages
LEFT JOIN stage_sites ON cd_supplr_site = booked_plant
LEFT JOIN iso_country ON iso_cntry_alpha_two_cd = cd_sp_country_code
QUALIFY row_number() OVER (
    PARTITION BY message_no ORDER BY na_site_name DESC, cd_sp_country_code DESC
) = 1
