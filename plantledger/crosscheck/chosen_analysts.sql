SELECT * FROM analyst_matches
QUALIFY row_number() OVER (PARTITION BY message_no ORDER BY analyst DESC, analyst_std DESC) = 1
