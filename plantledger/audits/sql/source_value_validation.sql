-- One more row of nulls, not counted below, keeps every column in the result of empty tables.
WITH messages AS (
    SELECT * FROM txn_messages UNION ALL BY NAME SELECT NULL AS id
), quotes AS (
    SELECT * FROM fx_rates UNION ALL BY NAME SELECT NULL AS cd_currency
), integers AS (
    SELECT column_name, raw FROM messages
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        txn_qty, part_four_wall_variance_qty, part_labor_hour_adj_qty, s4_material_doc_year,
        verification_cnt, verification_crct_cnt))
), decimals AS (
    SELECT column_name, raw FROM messages
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        cusinv_cost_amt, ep_cost_amt, le_cost_amt, po_unit_cost_amt, tp_unit_cost_amt,
        unit_current_work_std_num, unit_budgted_work_std_num))
    UNION ALL SELECT 'pc_us_ratio', pc_us_ratio FROM quotes
), dates AS (
    SELECT column_name, raw FROM messages
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        disbursed_date, rejected_date, price_last_changed_date_s4))
), cells AS (
    SELECT *, as_integer(raw) IS NOT NULL AS reads FROM integers
    UNION ALL SELECT *, as_decimal(raw) IS NOT NULL FROM decimals
    UNION ALL SELECT *, as_date(raw) IS NOT NULL FROM dates
    UNION ALL
    SELECT 'txn_timestamp_cdate', txn_timestamp_cdate, as_timestamp(txn_timestamp_cdate) IS NOT NULL
    FROM messages
)
SELECT column_name,
    count(*) FILTER (raw IS NULL) - 1 AS null_rows,
    count(*) FILTER (trimmed(raw) = '') AS blank_rows,
    count(*) FILTER (reads) AS readable_rows,
    count(*) FILTER (trimmed(raw) <> '' AND NOT reads) AS unreadable_rows,
    min(trimmed(raw)) FILTER (trimmed(raw) <> '' AND NOT reads) AS first_bad_value,
    column_name IN ('unit_current_work_std_num', 'unit_budgted_work_std_num', 'pc_us_ratio',
                    'price_last_changed_date_s4', 'txn_timestamp_cdate') AS is_strict
FROM cells GROUP BY column_name
