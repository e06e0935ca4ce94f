WITH judged AS (
    SELECT plant, month, usd, cleaned(s4_material_doc_number) AS document,
        as_date(s4_posting_date) AS posted_on,
        CASE
            WHEN document IS NULL THEN 'unposted'
            WHEN count(DISTINCT id) OVER (PARTITION BY document, s4_material_doc_year) > 1
                THEN 'shared_document'
            WHEN cleaned(s4_plant) <> cleaned(hiermstr_oploc) THEN 'wrong_plant'
            WHEN posted_on IS NULL OR day IS NULL THEN 'undated'
            WHEN month_of(posted_on) <> month THEN 'other_period'
            ELSE 'matched'
        END AS outcome
    FROM ledger_entries
)
SELECT plant, month, outcome, count(*) AS txn_rows, ifnull(sum(usd), 0) AS cost_usd
FROM judged GROUP BY ALL
