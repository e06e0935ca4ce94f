WITH RECURSIVE uses AS (
    SELECT part_num, usd,
        ifnull(cleaned(ref_part_prefix_num), '') || '-' || cleaned(ref_part_base_num) || '-'
            || ifnull(cleaned(ref_part_suffix_num), '') AS other
    FROM ledger_entries WHERE part_num <> '--'
), links(a, b) AS (
    SELECT part_num, other FROM uses UNION SELECT other, part_num FROM uses
), reach(part_num, member) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT part_num, b FROM reach JOIN links ON a = member WHERE b IS NOT NULL
), costs AS (
    SELECT part_num AS member, sum(usd) AS cost FROM uses GROUP BY 1
)
SELECT part_num, min(member) AS group_id, count(*) AS group_size,
    ifnull(sum(cost), 0) AS group_cost_usd
FROM reach LEFT JOIN costs USING (member) GROUP BY part_num
