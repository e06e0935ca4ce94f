-- Every message with the values that most statements derive from it.
SELECT *,
    row_number() OVER () AS message_no,
    trimmed(txn_rule_code) AS rule,
    coalesce(trimmed(status) = 'PROCESSED', false) AS is_processed,
    coalesce(rule IN ('34', '50', '51', '51E', '58', '64', '64C', '74',
                      '80', '80E', '80U', '80V', '80W', 'CE', 'PC'), false) AS has_known_rule,
    is_processed AND source_business_date IS NOT NULL AND has_known_rule AS is_accepted,
    trimmed(object_storage_id) AS file_id,
    cleaned(part_prefix_num) AS prefix,
    cleaned(part_base_num) AS base,
    cleaned(part_suffix_num) AS suffix,
    cleaned(part_control_num) AS control,
    [ifnull(prefix, 'NULL'), ifnull(base, 'NULL'), ifnull(suffix, 'NULL'), ifnull(control, 'NULL')]
        AS part_key,
    if(rule = '64', tidied(gsdb_shipped_from_code), trimmed(plant)) AS booked_plant,
    if(tidied(cmms_dept_code) IS NULL, NULL, padded(cmms_dept_code)) AS booked_dept,
    tidied(work_center_num) AS booked_center,
    business_event_effective_date AS event_day,
    coalesce(event_day, as_date(txn_timestamp_cdate), utc_day(txn_last_update_timestamp),
             DATE '2100-01-01') AS as_of_date,
    as_integer(txn_qty) * if(rule = '34', -1, 1) AS quantity,
    as_decimal(ep_cost_amt) AS price,
    trimmed(ep_currency_code) AS price_currency
FROM txn_messages
