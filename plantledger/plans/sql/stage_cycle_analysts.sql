SELECT DISTINCT trimmed(cd_plant) AS cd_plant,
    cleaned(no_part_prefix) AS no_part_prefix, cleaned(no_part_base) AS no_part_base,
    cleaned(no_part_suffix) AS no_part_suffix, cleaned(no_part_control) AS no_part_control,
    trimmed(cd_cycle_chk_anal) AS cd_cycle_chk_anal, qt_unt_bws_cur
FROM cycle_analyst
