WITH RECURSIVE links AS (
    SELECT DISTINCT cleaned(original_lift_tag_cnum) AS parent, cleaned(lift_tag_cnum) AS child
    FROM txn_ledger WHERE child IS NOT NULL
), paths(path) AS (
    SELECT DISTINCT [cleaned(lift_tag_cnum)] FROM ledger_entries
    WHERE rule = '74'
        AND cleaned(quality_reject_code) IS NOT NULL AND cleaned(lift_tag_cnum) IS NOT NULL
    UNION ALL
    SELECT list_append(path, child) FROM paths JOIN links ON parent = path[-1]
    WHERE NOT list_contains(path, child)
)
SELECT DISTINCT ON (tag) path[-1] AS tag, (len(path) - 1)::INTEGER AS hops, path[1] AS source_tag
FROM paths ORDER BY hops, source_tag
