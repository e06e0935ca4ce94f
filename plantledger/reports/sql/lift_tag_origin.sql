-- Walks down from the origins, so whatever is never reached hangs on a loop.
WITH RECURSIVE tags AS (
    SELECT cleaned(lift_tag_cnum) AS tag,
        min(nullif(cleaned(original_lift_tag_cnum), cleaned(lift_tag_cnum))) AS parent
    FROM txn_ledger WHERE tag IS NOT NULL GROUP BY 1
), descent(tag, origin_tag, depth) AS (
    SELECT DISTINCT name, name, 0 FROM (SELECT unnest([tag, parent]) AS name FROM tags)
    WHERE name IS NOT NULL AND name NOT IN (SELECT tag FROM tags WHERE parent IS NOT NULL)
    UNION ALL
    SELECT tags.tag, origin_tag, depth + 1 FROM descent JOIN tags ON tags.parent = descent.tag
)
SELECT tag, origin_tag, depth, origin_tag IS NULL AS looped FROM tags LEFT JOIN descent USING (tag)
