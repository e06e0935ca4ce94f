-- Every pair of a message and a staged analyst row that fits it.
SELECT m.message_no, a.cd_cycle_chk_anal AS analyst, a.qt_unt_bws_cur AS analyst_std
FROM keyed_messages m
JOIN stage_cycle_analysts a
    ON a.cd_plant = m.booked_plant
    AND m.part_key = [ifnull(a.no_part_prefix, 'NULL'), ifnull(a.no_part_base, 'NULL'),
                      ifnull(a.no_part_suffix, 'NULL'), ifnull(a.no_part_control, 'NULL')]
