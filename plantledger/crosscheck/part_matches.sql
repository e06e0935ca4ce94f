-- Every pair of a message and a staged part row that fits it.
SELECT m.message_no, p.effective_in_date, p.part_desc
FROM keyed_messages m
JOIN stage_part_master p
    ON m.part_key = [ifnull(p.part_prefix_num, 'NULL'), ifnull(p.part_base_num, 'NULL'),
                     ifnull(p.part_suffix_num, 'NULL'), ifnull(p.part_control_num, 'NULL')]
    AND p.effective_in_date <= m.as_of_date AND m.as_of_date < p.effective_out_date
